"""Generic operators for nested records: schema pruning, unnesting, flattening.

These know nothing about roofs.  Paths are dotted field names; array levels
are passed through transparently, so ``a.items.price`` names the ``price``
field of the elements of array ``a.items``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def prune_schema(schema: T.StructType, drop: Iterable[str]) -> T.StructType:
    """A copy of ``schema`` without the fields at the given dotted paths.

    Reading parquet with the pruned schema makes the scan skip those leaf
    columns entirely, which nested-field pruning cannot do through the
    generators that unnest arrays.
    """
    drop = set(drop)

    def prune(dt: T.DataType, prefix: str) -> T.DataType:
        if isinstance(dt, T.StructType):
            fields = []
            for f in dt.fields:
                path = f"{prefix}{f.name}"
                if path in drop:
                    continue
                fields.append(T.StructField(f.name, prune(f.dataType, path + "."), f.nullable,
                                            f.metadata))
            return T.StructType(fields)
        if isinstance(dt, T.ArrayType):
            return T.ArrayType(prune(dt.elementType, prefix), dt.containsNull)
        if isinstance(dt, T.MapType):
            return T.MapType(dt.keyType, prune(dt.valueType, prefix), dt.valueContainsNull)
        return dt

    return prune(schema, "")


def explode_with_position(df: DataFrame, array_col: str, pos_name: str, value_name: str,
                          outer: bool = False, keep: Iterable[str] | None = None) -> DataFrame:
    """One row per array element with its 0-based position.

    Without ``outer`` a null or empty array gives no rows and null elements are
    dropped; with ``outer`` such a parent keeps one row with null position and
    value, as a left join would.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != array_col]
    gen = F.posexplode_outer(array_col) if outer else F.posexplode(array_col)
    out = df.select(*keep, gen.alias(pos_name, value_name))
    return out if outer else out.where(F.col(value_name).isNotNull())


def flatten_struct(df: DataFrame, sep: str = "_", columns: Iterable[str] | None = None) -> DataFrame:
    """Expand struct columns recursively into leaf columns named by their path.

    Arrays and maps stay whole.  ``columns`` limits which columns are expanded.
    """
    targets = set(columns) if columns is not None else None
    out: list[Column] = []

    def walk(col: Column, dt: T.DataType, name: str) -> None:
        if isinstance(dt, T.StructType) and dt.fields:
            for f in dt.fields:
                walk(col[f.name], f.dataType, f"{name}{sep}{f.name}")
        else:
            out.append(col.alias(name))

    for f in df.schema.fields:
        if targets is None or f.name in targets:
            walk(F.col(f"`{f.name}`"), f.dataType, f.name)
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)


def normalize_records(df: DataFrame, record_path: list[str], meta: Iterable[str] = (),
                      record_prefix: str = "", sep: str = "_") -> DataFrame:
    """Follow ``record_path`` through structs and arrays, one row per final element.

    Each array step is unnested with its position (``<step>_pos``); null or
    empty arrays give no rows.  ``meta`` names what is repeated on every row:
    columns of ``df``, or dotted paths to fields of any struct on the way
    (``site.buildings.area``).  Absent ones are null.  The final elements are
    flattened with :func:`flatten_struct` and prefixed with ``record_prefix``.
    """
    meta = list(meta)
    carried = [m for m in meta if m in df.columns]
    positions: list[str] = []

    def kept() -> list[Column]:
        return [F.col(f"`{c}`") for c in carried + positions]

    node = F.col("_node")
    cur = df.select(*kept(), F.col(f"`{record_path[0]}`").alias("_node"))
    dt = df.schema[record_path[0]].dataType
    walked, steps = [record_path[0]], list(record_path[1:])
    while True:
        if isinstance(dt, T.ArrayType):
            pos = f"{walked[-1]}_pos"
            while pos in positions or pos in meta:
                pos = f"{pos}_"
            cur = cur.select(*kept(), F.posexplode("_node").alias(pos, "_node")).where(node.isNotNull())
            positions.append(pos)
            dt = dt.elementType
            continue
        if not steps:
            break
        if isinstance(dt, T.StructType):
            here = {".".join([*walked, name]): name for name in dt.fieldNames()}
            found = [m for m in meta if m in here and m not in carried]
            cur = cur.select(*kept(), *[node[here[m]].alias(m) for m in found], "_node")
            carried += found
        step = steps.pop(0)
        if not isinstance(dt, T.StructType) or step not in dt.fieldNames():
            raise ValueError(f"record path step {step!r} does not exist")
        cur = cur.select(*kept(), node[step].alias("_node"))
        dt = dt[step].dataType
        walked.append(step)
    cur = cur.select(*[F.col(f"`{m}`") if m in carried else F.lit(None).cast("string").alias(m) for m in meta],
                     *positions, "_node")
    if isinstance(dt, T.StructType):
        flat = flatten_struct(cur, sep=sep, columns=["_node"])
        renamed = [F.col(f"`{c}`").alias(record_prefix + c[len("_node") + len(sep):])
                   if c.startswith("_node" + sep) else F.col(f"`{c}`") for c in flat.columns]
        return flat.select(*renamed)
    return cur.withColumnRenamed("_node", record_prefix + "value")


def flatten_array_column(df: DataFrame, array_col: str, keys: Iterable[str],
                         record_path: list[str] | None = None, meta: Iterable[str] = (),
                         sep: str = "_") -> DataFrame:
    """Turn an array column into a child table keyed by ``keys``.

    Each element becomes a row (with ``<array_col>_pos``); with a
    ``record_path`` the elements are normalised further along that path with
    the prefix ``<array_col>_<path>_``, otherwise they are flattened.  ``meta``
    names columns of ``df`` or fields of the element itself to repeat.
    """
    keys, meta = list(keys), list(meta)
    rows = explode_with_position(df, array_col, f"{array_col}_pos", "_elem",
                                 keep=keys + [m for m in meta if m in df.columns])
    if record_path:
        prefix = f"{array_col}{sep}{sep.join(record_path)}{sep}"
        own = {f"_elem.{m}": m for m in meta if m not in df.columns}
        names = [m if m in df.columns else f"_elem.{m}" for m in meta]
        child = normalize_records(rows, ["_elem", *record_path], meta=[*keys, f"{array_col}_pos", *names],
                                  record_prefix=prefix, sep=sep)
        return child.toDF(*[own.get(c, c) for c in child.columns])
    flat = flatten_struct(rows, sep=sep, columns=["_elem"])
    return flat.toDF(*[f"{array_col}{c[len('_elem'):]}" if c.startswith("_elem") else c
                       for c in flat.columns])


def prefix_columns(df: DataFrame, prefix: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Prefix every column name except the excluded ones (e.g. the parent key)."""
    exclude = set(exclude)
    return df.toDF(*[c if c in exclude else f"{prefix}{c}" for c in df.columns])
