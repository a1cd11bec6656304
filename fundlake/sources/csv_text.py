"""Split the text of a CSV file into records and fields, in one pass over the text.

Runs in executors' Python workers on batches of whole files; this module's code
is shipped with its tasks, so executors need pyarrow but not this package.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quoted run counts only where a field starts; what follows it up to the comma
# is kept as text. A quote anywhere else, or one never closed, is text as well.
_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)")?([^,\n]*+)(,|\n|\Z)')


def split_csv(text: str) -> list[list[str]]:
    """Records of unquoted fields.

    Records end at LF or CRLF outside quotes. A leading byte-order mark, blank
    lines and a final line end make no record.
    """
    records: list[list[str]] = []
    record: list[str] = []
    at, start, end = (1 if text.startswith("﻿") else 0), 0, len(text)
    start = at
    while at <= end:
        field = _FIELD.match(text, at)
        quoted, rest, stop = field.groups()
        if stop != "," and rest.endswith("\r"):
            rest = rest[:-1]
        record.append(rest if quoted is None else quoted.replace('""', '"') + rest)
        at = field.end()
        if stop != ",":
            if text[start:at].strip("\r\n"):
                records.append(record)
            record, start = [], at
            if not stop:
                break
    return records


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the files' text, by their records."""
    for b in batches:
        for at in range(b.num_rows):
            row = b.slice(at, 1)
            parsed = pa.array([split_csv(row.column(b.num_columns - 1)[0].as_py() or "")], pa.list_(pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays([*row.columns[:-1], parsed], names=[*b.schema.names[:-1], "_recs"])
