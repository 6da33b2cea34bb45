"""Conforming landed frames to a contract in one projection.

The steps run in a fixed, observable order: normalise headers, map aliases,
merge columns that share a target (first non-NULL raw value, in source
column order, *before* cleaning), add missing columns as NULL and drop
extras, clean text, then parse typed values. All of it compiles into a
single ``select``, so conforming is one narrow stage fused with the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermart.functions.parse import option_flag, parse_boolean, parse_date, parse_integer, parse_money
from ledgermart.functions.text import clean_text, normalize_header
from ledgermart.plans.contracts import KIND_TYPES, Contract


def candidate_columns(df: DataFrame, contract: Contract, by_name: bool = False) -> dict[str, list[tuple[str, T.DataType]]]:
    """Target -> source columns (positional names, or own names, and types), in source order."""
    amap = contract.alias_map()
    out: dict[str, list[tuple[str, T.DataType]]] = {f.name: [] for f in contract.fields}
    for i, fld in enumerate(df.schema.fields):
        target = amap.get(normalize_header(fld.name))
        if target is not None:
            out[target].append((f"`{fld.name}`" if by_name else f"_src{i}", fld.dataType))
    return out


def _typed(kind: str, raw: Column) -> Column:
    text = clean_text(raw)
    if kind == "text":
        return text
    if kind == "date":
        return parse_date(text)
    if kind == "money":
        return parse_money(text)
    if kind == "int":
        return parse_integer(text, "int")
    if kind == "long":
        return parse_integer(text, "bigint")
    if kind == "flag":
        return parse_boolean(text)
    if kind == "option":
        return option_flag(text)
    raise ValueError(f"unknown kind {kind!r}")


def conform_columns(df: DataFrame, contract: Contract, skip_blank: bool = False, by_name: bool = False) -> list[Column]:
    """The typed contract columns of ``df``.

    Expressions refer to positional names (``_src<i>``, see :func:`conform`)
    or, with ``by_name=True``, to the frame's own (unique) column names.
    """
    cands = candidate_columns(df, contract, by_name)
    target_types = {f.name: KIND_TYPES[f.kind] for f in contract.fields}
    exprs: dict[str, Column] = {}
    for f in contract.fields:
        srcs = cands[f.name]
        want = target_types[f.name]
        if not srcs:
            exprs[f.name] = F.lit(None).cast(want)
            continue
        if len(srcs) == 1 and srcs[0][1].simpleString() == want and f.kind in ("long", "int", "date", "money"):
            exprs[f.name] = F.col(srcs[0][0])
            continue
        cols = [F.col(n).cast("string") for n, _ in srcs]
        if skip_blank and len(cols) > 1:
            raw = F.coalesce(*[clean_text(c) for c in cols])
        else:
            raw = cols[0] if len(cols) == 1 else F.coalesce(*cols)
        exprs[f.name] = _typed(f.kind, raw)
    for name, (fn, src) in contract.derived.items():
        base = exprs[src]
        exprs[name] = (F.year(base) if fn == "year" else F.month(base)).cast(target_types[name])
    return [exprs[f.name].cast(target_types[f.name]).alias(f.name) for f in contract.fields]


def conform(
    df: DataFrame,
    contract: Contract,
    loaded_at: _dt.datetime | Column | None = None,
    keep: tuple[str, ...] = (),
    skip_blank: bool = False,
) -> DataFrame:
    """Conform a landed frame to ``contract`` and add the audit columns.

    ``keep`` names source columns (by normalised header) carried through
    unchanged after the contract columns, e.g. ``extracted_at``.
    ``skip_blank=True`` merges duplicate columns on cleaned values, so a
    blank first candidate no longer hides a later real value.
    """
    positional = df.toDF(*[f"_src{i}" for i in range(len(df.columns))])
    body = conform_columns(df, contract, skip_blank=skip_blank)
    if loaded_at is None:
        loaded = F.localtimestamp()
    elif isinstance(loaded_at, Column):
        loaded = loaded_at
    else:
        loaded = F.lit(loaded_at)
    source_system = F.lit(contract.source_system).alias("source_system")
    loaded_col = loaded.cast("timestamp_ntz").alias("loaded_at")
    headers = [normalize_header(c) for c in df.columns]
    kept = [F.col(f"_src{headers.index(k)}").alias(k) for k in keep]
    if contract.source_system_first:
        out = [source_system, *body, loaded_col]
    else:
        out = [*body, source_system, loaded_col]
    return positional.select(*out, *kept)
