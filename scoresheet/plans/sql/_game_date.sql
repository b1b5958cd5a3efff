-- The UTC date of the column started_at, whatever the connection's time zone.
make_timestamp(epoch_us(started_at))::DATE
