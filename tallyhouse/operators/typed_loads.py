"""Raw tables without declared columns: each field of the extracts gets its type from its values.

Types widen and never narrow: whole numbers to fractions, and anything else
that doesn't agree to text.  A column that widens keeps its earlier values,
also when the table was published before the wider ones arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.extract_loads import LOAD_COLUMNS, publish_raw
from tallyhouse.operators.loads import LOAD_ID, completed_loads
from tallyhouse.sources import extracts

#: Types of columns for the types of values; a field of nulls alone has no column.
COLUMN_TYPES = {
    "boolean": "boolean", "bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz", "string": "string"
}


def wider_type(one: str, other: str) -> str:
    """The narrowest column type that holds the values of both."""
    if one == other:
        return one
    return "double" if {one, other} == {"bigint", "double"} else "string"


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def type_changes(elements: DataFrame) -> DataFrame:
    """(load_id, entity, field, old_type, new_type): columns that are new or of another type after a load.

    The values of a load are counted by kind first, so what is followed from
    load to load is one row per load, entity and field.
    """
    per_load = extracts.field_kinds(elements).groupBy("entity", "field", LOAD_ID).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(k)).alias(k) for k in extracts.KINDS]
    )
    by_load = Window.partitionBy("entity", "field").orderBy(LOAD_ID)
    so_far = per_load.select("entity", "field", LOAD_ID, *[F.sum(c).over(by_load).alias(c) for c in ("n", *extracts.KINDS)])
    typed = so_far.withColumn("new_type", F.nullif(extracts.type_of_values(F.col("n")), F.lit("null")))
    typed = typed.withColumn("old_type", F.lag("new_type").over(by_load))
    changed = F.col("new_type").isNotNull() & ~F.col("new_type").eqNullSafe(F.col("old_type"))
    return typed.where(changed).select(LOAD_ID, "entity", "field", "old_type", "new_type")


def column_types(changes: DataFrame) -> dict[str, dict[str, tuple[str, str]]]:
    """Per entity, each column's field and type after the last load.

    Column names don't tell upper from lower case: a field that would clash
    with another one or with a column of the load gets ``_2`` after its name.
    There is one row per field, so the result is small at any data size.
    """
    last = changes.groupBy("entity", "field").agg(F.max_by("new_type", LOAD_ID).alias("type"))
    out: dict[str, dict[str, tuple[str, str]]] = {e: {} for e in extracts.DECLARED_FIELDS}
    for entity, field, kind in last.orderBy("entity", "field").collect():
        if entity in out:
            name = field
            while name.lower() in {c.lower() for c in out[entity]} | LOAD_COLUMNS:
                name += "_2"
            out[entity][name] = (field, COLUMN_TYPES[kind])
    return out


def typed_records(elements: DataFrame, entity: str, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Elements of one entity with the given columns, the latest record per key."""
    held = F.expr("try_variant_get(e, '$', 'map<string,variant>')")
    key = F.expr(f"try_variant_get(e, '$.{extracts.key_field(entity)}', 'bigint')")
    latest = Window.partitionBy("_key").orderBy(F.desc(LOAD_ID), F.desc("file_id"), F.desc("pos"))
    rows = elements.where(F.col("entity") == entity).withColumn("_key", key)
    rows = rows.withColumn("_pick", F.row_number().over(latest)).where("_pick = 1").withColumn("_held", held)
    values = [
        F.try_variant_get(F.try_element_at("_held", F.lit(field)), "$", kind).alias(name)
        for name, (field, kind) in columns.items()
    ]
    return rows.select(*values, LOAD_ID)


def merge_widened(published: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """``published`` with the rows of ``fresh`` upserted on ``key``, its columns widened where these need it.

    Columns that only one side has are null in the rows of the other.  Of one
    key, the row of the greater load stays; ``fresh`` wins within a load.
    """
    sides = [{f.name.lower(): f for f in df.schema} for df in (published, fresh)]
    columns = {}
    for name in {**sides[0], **sides[1]}:
        kinds = [side[name].dataType.simpleString() for side in sides if name in side]
        columns[name] = ((sides[0].get(name) or sides[1][name]).name, wider_type(kinds[0], kinds[-1]))
    parts = [
        df.select(
            *[(_quoted(side[n].name) if n in side else F.lit(None)).cast(kind).alias(label) for n, (label, kind) in columns.items()],
            F.lit(i).alias("_side"),
        )
        for i, (df, side) in enumerate(zip((published, fresh), sides))
    ]
    latest = Window.partitionBy(_quoted(key)).orderBy(F.desc(LOAD_ID), F.desc("_side"))
    rows = parts[0].unionByName(parts[1]).withColumn("_pick", F.row_number().over(latest))
    return rows.where("_pick = 1").drop("_pick", "_side")


def load_typed(judged: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Publish a typed raw table per entity from the counting loads; return how the columns' types changed."""
    elements = extracts.accepted_elements(judged).join(completed_loads(load_runs), LOAD_ID, "left_semi")
    changes = type_changes(elements).checkpoint()
    publish_typed(elements, changes, "typed")
    return changes


def publish_typed(elements: DataFrame, changes: DataFrame, prefix: str) -> None:
    """Publish ``<prefix>_<entity>`` for every entity, with the columns that ``changes`` end in."""
    columns = column_types(changes)
    publish_raw(elements.sparkSession, prefix, {e: typed_records(elements, e, columns[e]) for e in columns})
