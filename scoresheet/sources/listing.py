"""List archive files. Unlike Spark's built-in listing, this never skips a file silently."""

from __future__ import annotations

import logging
import re
from urllib.parse import quote

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.sources.decoding import resolve_uri
from scoresheet.sources.storage import find_files, qualify_path
from scoresheet.sources.tables import create_local_table

log = logging.getLogger(__name__)

LISTING_SCHEMA = "path string, file_path string, file_name string, size_bytes bigint, modified_ns bigint"

# Hidden files such as checksums, in-progress uploads, success markers and temporary job output.
_IGNORED_PATH_PATTERN = re.compile(r"/\.|/_SUCCESS$|/_temporary/|\._COPYING_$")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files at a file, directory or glob path for ``Archives.listed``.

    Empty files are included, no file is opened, and every skipped path is logged. ``file_path``
    is ``path`` as a URI. ``file_id`` is a hash of the path, so it is stable across runs;
    ``file_number`` is the 1-based position in path order.
    """
    roots = find_files(spark, path)
    if not roots:
        raise FileNotFoundError(f"no archive at {path}")
    files = []
    for root in roots:
        uri = qualify_path(spark, root)
        fs, location = resolve_uri(uri)
        entries = fs.get_file_info([location])
        if not entries[0].is_file:
            entries = fs.get_file_info(FileSelector(location, recursive=True))
        for file in (entry for entry in entries if entry.is_file):
            relative_path = file.path.removeprefix(location)
            if _IGNORED_PATH_PATTERN.search(relative_path or f"/{file.base_name}"):
                log.warning(
                    "skipping %s, whose name marks it as no archive",
                    root + relative_path,
                )
            else:
                path_fields = (
                    root + relative_path,
                    uri + quote(relative_path),
                    file.base_name,
                )
                files.append((*path_fields, file.size, file.mtime_ns))
    numbered_files = ((*file, number) for number, file in enumerate(sorted(files), 1))
    listing = create_local_table(
        spark, numbered_files, f"{LISTING_SCHEMA}, file_number bigint"
    )
    return listing.withColumn("file_id", F.xxhash64("path"))
