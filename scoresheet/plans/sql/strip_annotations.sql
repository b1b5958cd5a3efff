SELECT game_id, trim(
    regexp_replace(
        regexp_replace(regexp_replace(movetext, '\{[^}]*\}?', ' ', 'g'), '[0-9]+\.\.\.', ' ', 'g'),
        '[[:space:]]+', ' ', 'g'
    ), ' '
) AS moves
FROM game_moves
