"""JSON documents as node tables, keeping document order.

Spark's VARIANT sorts object keys, and ``from_json`` normalises number text, so neither keeps
what document-order rules need.  This module turns each document into rows, one per JSON node,
in pre-order: the root is position 0, object members follow in document order and array
elements in index order.  The walk itself is a small Python helper run through
``mapInPandas`` (Arrow batches, no shuffle: every node stays in the partition of its
document); everything built on the node table - search, schema discovery, first-match
rules - is expressed with Spark aggregations.

Duplicate keys follow the usual JSON-object reading: the last value wins and the member keeps
the position of its first occurrence.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The walk runs in Python workers; ship this module's code with the task so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_FIELDS = [
    T.StructField("node_pos", T.IntegerType(), False),
    T.StructField("parent_pos", T.IntegerType(), True),
    T.StructField("depth", T.IntegerType(), False),
    T.StructField("member", T.StringType(), True),
    T.StructField("pointer", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("json_type", T.StringType(), False),
    T.StructField("scalar", T.StringType(), True),
    T.StructField("ancestry", T.StringType(), False),
]


# Nodes held in memory before they are passed on, however many nodes a document has, and the most
# characters in their places, which are long in deeply nested documents.
NODES_AT_ONCE = 5_000
CHARACTERS_AT_ONCE = 5_000_000


class _Number(str):
    """Marks a JSON number while keeping its text exactly as written."""


def _reject_constant(name: str) -> None:
    raise ValueError(f"not JSON: {name}")


def load_json(text: str):
    """Parse one JSON document, keeping number text; NaN and Infinity are rejected."""
    return json.loads(
        text, parse_int=_Number, parse_float=_Number, parse_constant=_reject_constant
    )


_TOKENS = re.compile(r'"(?:[^"\\]|\\.)*"|[^\s"\[\]{},:]+|[\[\]{}]')


def load_deep(text: str):
    """``load_json`` for valid JSON that is nested too deeply for calls within calls."""
    root: list = []
    holder, key, outer = root, None, []
    for token in _TOKENS.findall(text):
        if token in ("]", "}"):
            holder = outer.pop()
            continue
        value = {"{": dict, "[": list}[token]() if token in ("{", "[") else load_json(token)
        if isinstance(holder, list):
            holder.append(value)
        elif key is None:
            key = value
            continue
        else:
            holder[key], key = value, None
        if token in ("{", "["):
            outer.append(holder)
            holder = value
    return root[0]


def _plain(value):
    """Text with half surrogate pairs replaced by ``?``, as the JVM writes them."""
    return value.encode("utf-8", "replace").decode("utf-8") if isinstance(value, str) else value


def _escape(member: str) -> str:
    return member.replace("~", "~0").replace("/", "~1")


def walk(doc, members: frozenset[str] | None = None) -> Iterator[tuple]:
    """Yield node tuples in pre-order, matching ``NODE_FIELDS``.

    ``ancestry`` holds one letter per ancestor, root first: ``o`` for an object, ``a`` for an
    array.  With ``members`` given, only string nodes under one of those member names are
    yielded (positions still count every node).
    """
    stack = [(doc, None, 0, None, "", "$", "")]
    pos = 0
    while stack:
        value, parent, depth, member, pointer, path, ancestry = stack.pop()
        here = pos
        pos += 1
        if isinstance(value, dict):
            jtype, scalar = "object", None
            items = list(value.items())
            for key, child in reversed(items):
                stack.append((child, here, depth + 1, key, pointer + "/" + _escape(key),
                              path + "." + key, ancestry + "o"))
        elif isinstance(value, list):
            jtype, scalar = "array", None
            for i in range(len(value) - 1, -1, -1):
                stack.append((value[i], here, depth + 1, None, pointer + "/" + str(i),
                              path + "[]", ancestry + "a"))
        elif isinstance(value, _Number):
            jtype, scalar = "number", str.__str__(value)
        elif isinstance(value, str):
            jtype, scalar = "string", value
        elif value is True or value is False:
            jtype, scalar = "boolean", "true" if value else "false"
        else:
            jtype, scalar = "null", None
        if members is not None and (jtype != "string" or member not in members):
            continue
        yield (here, parent, depth, member, pointer, path, jtype, scalar, ancestry)


def explode_nodes(
    df: DataFrame,
    keys: Sequence[str],
    body: str = "body",
    members: Iterable[str] | None = None,
    distinct_paths: bool = False,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """One row per JSON node of ``df[body]``, carrying the ``keys`` columns.

    Documents that do not parse yield no rows.  ``members`` keeps only string members with
    those names.  ``distinct_paths`` keeps one row per (path, json_type) per document, which
    is what schema discovery needs, and shrinks the output before any shuffle.  ``fields`` names the
    node columns wanted, so that no others are held in memory and passed on.
    """
    keys = list(keys)
    wanted = frozenset(members) if members is not None else None
    key_fields = [df.schema[k] for k in keys]
    places = [i for i, f in enumerate(NODE_FIELDS) if fields is None or f.name in fields]
    out_schema = T.StructType(key_fields + [NODE_FIELDS[i] for i in places])
    names = [NODE_FIELDS[i].name for i in places]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows: list[tuple] = []
            characters = 0
            key_values = [pdf[k].tolist() for k in keys]
            for i, text in enumerate(pdf[body].tolist()):
                if text is None:
                    continue
                try:
                    doc = load_json(text)
                except RecursionError:
                    doc = load_deep(text)
                except ValueError:
                    continue
                prefix = tuple(col[i] for col in key_values)
                seen: set[tuple[str, str]] = set()
                nodes = walk(doc, wanted)
                if "\\u" in text:
                    nodes = (tuple(map(_plain, node)) for node in nodes)
                for node in nodes:
                    if distinct_paths:
                        sig = (node[5], node[6])
                        if sig in seen:
                            continue
                        seen.add(sig)
                    rows.append(prefix + (node if fields is None else tuple(node[p] for p in places)))
                    characters += len(node[4]) + len(node[5])
                    if len(rows) >= NODES_AT_ONCE or characters >= CHARACTERS_AT_ONCE:
                        yield pd.DataFrame.from_records(rows, columns=keys + names)
                        rows, characters = [], 0
            yield pd.DataFrame.from_records(rows, columns=keys + names)

    return df.select(*keys, body).mapInPandas(run, out_schema)
