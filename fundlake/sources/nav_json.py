"""Read the JSON text of NAV payloads strictly, keeping every value's text.

Runs in executors' Python workers; this module's code is shipped with its tasks,
so executors need pyarrow but not this package.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK, MALFORMED, BAD_STRUCTURE, EMPTY = "ok", "malformed", "bad_structure", "empty"


class _Number(str):
    """A number as written."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _clean(text: str) -> str:
    """The text without halves of characters, which escapes can produce but UTF-8 can't hold."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def _text(value, inner: bool = False) -> str | None:
    """A string itself, the JSON text of anything else; null for null."""
    if value is None:
        return "null" if inner else None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return json.dumps(_clean(value), ensure_ascii=False) if inner else _clean(value)
    if isinstance(value, list):
        return "[" + ",".join(_text(v, True) for v in value) + "]"
    return "{" + ",".join(f"{_text(k, True)}:{_text(v, True)}" for k, v in value.items()) + "}"


def read_payload(body: str | None) -> tuple[str, list[dict[str, str | None]] | None]:
    """Status of a payload and, if ok, its elements; one that is no object has no keys."""
    try:
        doc = json.loads(body or "", parse_float=_Number, parse_int=_Number, parse_constant=_refuse)
        if not isinstance(doc, dict):
            return MALFORMED, None
        if "meta" not in doc or "data" not in doc:
            return BAD_STRUCTURE, None
        data = doc["data"]
        if not isinstance(data, list) or not data:
            return EMPTY, None
        return OK, [{_clean(k): _text(v) for k, v in e.items()} if isinstance(e, dict) else {} for e in data]
    except (ValueError, RecursionError):
        return MALFORMED, None


def read_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the bodies, by status and elements."""
    elements = pa.list_(pa.map_(pa.string(), pa.string()))
    for b in batches:
        for at in range(b.num_rows):
            row = b.slice(at, 1)
            status, found = read_payload(row.column(b.num_columns - 1)[0].as_py())
            yield pa.RecordBatch.from_arrays(
                [*row.columns[:-1], pa.array([status]),
                 pa.array([None if found is None else [list(e.items()) for e in found]], elements)],
                names=[*b.schema.names[:-1], "status", "elements"])
