"""Identity resolution for people stored under multiple ids, which an upsert by id cannot detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from muster.functions.names import normalize_name
from muster.operators.components import connected_components, build_edges_by_key
from muster.operators.near_duplicates import find_pairs_within_one_edit
from muster.operators.projection import with_columns_no_pushdown
from muster.plans.batches.rows import is_complete
from muster.schemas import HIRE_COLUMNS
from muster.sources.inputs import read_input
from muster.store.scratch import materialize
from muster.store.tables import open_tables


def find_similar_pairs(hires: DataFrame) -> DataFrame:
    """Find hire pairs with the same time, department and job, and names within edit distance 1."""
    blocking_key = struct("hire_datetime", "department_id", "job_id").alias("block")
    return find_pairs_within_one_edit(
        hires.select("id", blocking_key, normalize_name(col("name")).alias("text"))
    )


def resolve_identities(versions: DataFrame) -> DataFrame:
    """Assign ``person_id`` and ``group_size`` to ids linked by a shared name and hire time."""
    normalized = with_columns_no_pushdown(
        versions, tidy=normalize_name(col("name"))
    ).filter(col("tidy") != "")
    components = connected_components(
        build_edges_by_key(normalized, ["hire_datetime", "tidy"])
    )
    groups = components.groupBy("component").agg(
        F.min("id").alias("person_id"), count("*").alias("group_size")
    )
    return components.join(materialize(groups), "component").drop("component")


def similar_hire_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find likely duplicates: hires with the same time, department and job, and a similar name.

    Names are compared ignoring case and extra whitespace. ``distance`` is 0 for an exact match and
    1 for a single insertion, deletion or substitution. Empty names never match.
    """
    return find_similar_pairs(open_tables(spark, source).hires)


def link_hire_identities(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Group the ids that belong to one person, linking re-entries and corrections transitively.

    All versions of a hire are used, stored or from a batch. ``person_id`` is the group's lowest id.
    """
    batch_hires = (
        read_input(spark, source, "hire_batches")
        .filter(is_complete())
        .select(*HIRE_COLUMNS)
    )
    return resolve_identities(
        open_tables(spark, store or source).hires.unionByName(batch_hires)
    )
