"""Reading source tables and publishing result tables.

Published tables live under a warehouse root, one directory per table and one
sub-directory per version.  A version is written in full first; only after
the write has committed is the catalog name pointed at it.  A reader
therefore sees the old or the new version, never a partial one, and a failed
write leaves the previous version in place.  This needs no transaction log:
the catalog update is the single atomic step.

A published name is a catalog view of its newest version, which the catalog
lists as a table of its own.  Replacing a view is one step even when columns
are new or change their type, and other sessions find the new version without
refreshing anything.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

RAW_DB = "shop_raw"
STAGING_DB = "shop_staging"
PROD_DB = "shop_prod"
AUDIT_DB = "shop_audit"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def warehouse_root(spark: SparkSession) -> str:
    """Root of published tables: ``tallyhouse.warehouse.dir`` or Spark's warehouse dir."""
    root = spark.conf.get("tallyhouse.warehouse.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint directory, set to a folder under the warehouse root only when unset."""
    jsc = spark.sparkContext._jsc
    cp = jsc.sc().getCheckpointDir()
    if cp.isDefined():
        return cp.get()
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def read_back(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, stored in the checkpoint folder; Spark then knows how few they are when it plans a join."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}/{new_version_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def new_version_id() -> str:
    """Sortable, unique version name: nanosecond time plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_location(spark: SparkSession, name: str, database: str) -> str:
    return f"{warehouse_root(spark)}/{database}/{name}"


def write_version(df: DataFrame, name: str, database: str = PROD_DB) -> str:
    """Write ``df`` as a version of ``database.name`` that no reader sees yet; return its location.

    Surrogate keys are random digits, which zstd halves and Spark's default codec doesn't shorten.
    """
    location = f"{table_location(df.sparkSession, name, database)}/v={new_version_id()}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(location)
    return location


def publish_table(df: DataFrame, name: str, database: str = PROD_DB) -> DataFrame:
    """Write ``df`` as a new version of ``database.name`` and switch readers to it.

    Returns the published table as a DataFrame read back from storage.
    """
    return point_table_at(df.sparkSession, name, database, write_version(df, name, database))


#: Property of a published name that holds where its rows lie.
LOCATION = "tallyhouse.location"


def replace_view(spark: SparkSession, full_name: str, query: str, properties: dict[str, str], binding: str = "") -> None:
    """Create or replace a catalog view in one step; a table that holds the name gives way, its files stay."""
    if spark.catalog.tableExists(full_name.replace("`", "")) and spark.catalog.getTable(full_name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {full_name}")
    props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {full_name} TBLPROPERTIES ({props}) {binding} AS {query}")


VERSION_DB = "shop_versions"


def version_table(spark: SparkSession, location: str) -> str:
    """Full catalog name of the written version at ``location``; its schema is read only once."""
    database, name, version = location.rstrip("/").split("/")[-3:]
    full = f"{VERSION_DB}.{_quote('_'.join((database, name, version.removeprefix('v=').replace('-', '_'))))}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {VERSION_DB}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet LOCATION '{location}'")
    return full


def point_table_at(spark: SparkSession, name: str, database: str, location: str) -> DataFrame:
    """Make ``database.name`` the written version at ``location`` and return the table.

    Columns that the table had and the new version lacks stay, as null.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    full = f"{_quote(database)}.{_quote(name)}"
    version = version_table(spark, location)
    columns = [_quote(f.name) for f in spark.table(version).schema]
    if spark.catalog.tableExists(f"{database}.{name}"):
        new = {c.lower() for c in columns}
        for f in spark.table(full).schema:
            if _quote(f.name).lower() not in new:
                columns.append(f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote(f.name)}")
    replace_view(spark, full, f"SELECT {', '.join(columns)} FROM {version}", {LOCATION: location})
    return spark.table(full)


def current_location(spark: SparkSession, name: str, database: str = PROD_DB) -> str | None:
    """Storage location of the published version, or None when unpublished."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return None
    held = _properties(spark, f"{_quote(database)}.{_quote(name)}")
    if RELEASE in held:
        return _properties(spark, held[RELEASE]).get(f"{LOCATION}.{database}.{name}")
    return held.get(LOCATION)


#: Property of a name that is published together with others: the view they share.
RELEASE = "tallyhouse.release"
#: Property of that view: whether anything has been published in it.
RELEASED = "tallyhouse.released"
RELEASE_DB = "shop_releases"


def publish_together(spark: SparkSession, release: str, relations: dict[tuple[str, str], str]) -> dict[tuple[str, str], DataFrame]:
    """Publish several relations, ``(database, name)`` each, in a single step; return them.

    A relation is the location of a written version, or a query (``SELECT ...``)
    that is run whenever it is read.

    All names read from one common view that holds every relation as a branch
    of its own, so replacing that view switches all of them.  Spark leaves the
    other branches out of a reader's plan, and columns and filters reach the
    files as ever.  Before the first release the names exist, but reading them
    fails.  A name that joins a later release can be read right after it.
    """
    for database in sorted({RELEASE_DB, *(d for d, _ in relations)}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    common = f"{_quote(RELEASE_DB)}.{_quote(release)}"
    queries = {
        k: v if v.lstrip().upper().startswith("SELECT") else f"SELECT * FROM {version_table(spark, v)}"
        for k, v in relations.items()
    }
    labels = {k: _quote(".".join(k)) for k in relations}
    nulls = {k: f"CAST(NULL AS {_struct_type(spark.sql(q))}) AS {labels[k]}" for k, q in queries.items()}
    branches = [
        f"SELECT '{'.'.join(own)}' AS relation, "
        + ", ".join(f"struct(*) AS {labels[k]}" if k == own else nulls[k] for k in relations)
        + f" FROM ({query})"
        for own, query in queries.items()
    ]
    places = {f"{LOCATION}.{'.'.join(k)}": v for k, v in relations.items() if queries[k] != v}

    def name_relations() -> None:
        for (database, name), label in labels.items():
            full = f"{_quote(database)}.{_quote(name)}"
            query = f"SELECT {label}.* FROM {common} WHERE relation = '{database}.{name}'"
            if current_release(spark, name, database) != common:
                replace_view(spark, full, query, {RELEASE: common}, "WITH SCHEMA EVOLUTION")

    if not published_before(spark, common):
        missing = "CAST(raise_error('nothing has been published here yet') AS STRING) AS relation"
        replace_view(spark, common, f"SELECT {missing}, {', '.join(nulls.values())}", {RELEASED: "false"})
        name_relations()
    replace_view(spark, common, " UNION ALL ".join(branches), {RELEASED: "true", **places})
    name_relations()
    return {(d, n): spark.table(f"{_quote(d)}.{_quote(n)}") for d, n in relations}


def published_before(spark: SparkSession, common: str) -> bool:
    """Whether a common view holds a release, and not just the promise of one."""
    return spark.catalog.tableExists(common.replace("`", "")) and _properties(spark, common).get(RELEASED) == "true"


def current_release(spark: SparkSession, name: str, database: str) -> str | None:
    """The common view that ``database.name`` reads from, if it is published together with others."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return None
    return _properties(spark, f"{_quote(database)}.{_quote(name)}").get(RELEASE)


def _properties(spark: SparkSession, full_name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect()}


def _struct_type(df: DataFrame) -> str:
    return "STRUCT<" + ", ".join(f"{_quote(f.name)}: {f.dataType.simpleString()}" for f in df.schema) + ">"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging result as a session view; readers always see the current plan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
