"""How often each source re-sends records, measured before any deduplication.

Upstream systems re-send: an order comes again when its status moves on, a
questionnaire is re-submitted under a new event id, a pharmacy resubmits a
fill, and some files carry exact copies of rows.  The cleaning jobs absorb all
of this, which also hides it.  ``duplicate_report`` makes it visible: one row
per source table with its identity key and

* ``rows``: rows landed;
* ``null_key_rows``: rows with a NULL in any key column (they still group,
  NULL equal to NULL, as in ``GROUP BY``);
* ``distinct_keys`` and ``repeated_keys`` (keys landed more than once);
* ``extra_rows``: rows beyond the first of each key, i.e. what
  deduplication on the key removes;
* ``exact_copy_rows``: rows identical in every column to an earlier one;
* ``max_copies``: the most rows any one key has.

Plan: rows are first grouped on all their columns (map-side combined, so
exact copies collapse before the shuffle), then the distinct rows are grouped
on the key, again partially aggregated before the shuffle, so a key holding a
large share of the rows still sends one row per map task.  The last step is a
global aggregate of one row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.workspace import read_source

# Source table and the columns that identify one record in it.  Screenings are
# re-sent under a new event id, fills resubmitted under a new fill id, so those
# two are identified by content.
SOURCE_KEYS = (
    ("order_landing", ("order_id",)),
    ("customer_landing", ("customer_id",)),
    ("patient_records", ("record_id",)),
    ("screening_events", ("patient_id", "event_ts", "source_system")),
    ("appointments", ("appointment_id",)),
    ("therapy_sessions", ("session_id",)),
    ("medication_fills", ("patient_id", "drug_class", "fill_date", "days_supply", "quantity", "pharmacy_id")),
    ("helpline_contacts", ("contact_id",)),
    ("program_referrals", ("referral_id",)),
)


def duplicate_summary(df: DataFrame, source: str, key_cols: tuple[str, ...] | list[str]) -> DataFrame:
    """One summary row of re-sends and copies for ``df`` keyed by ``key_cols``."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key_cols])
    per_key = (copies.groupBy(*key_cols)
               .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
               .select("_rows", "_distinct", any_null.alias("_null_key")))
    zero = F.lit(0).cast("bigint")
    return per_key.agg(
        F.coalesce(F.sum("_rows"), zero).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null_key"), F.col("_rows"))), zero).alias("null_key_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("_rows") - 1), zero).alias("extra_rows"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), zero).alias("exact_copy_rows"),
        F.coalesce(F.max("_rows"), zero).alias("max_copies"),
    ).select(F.lit(source).alias("source_table"), F.lit(",".join(key_cols)).alias("key_columns"),
             "rows", "null_key_rows", "distinct_keys", "repeated_keys", "extra_rows", "exact_copy_rows",
             "max_copies")


def duplicate_report(sources: dict[str, DataFrame], keys=SOURCE_KEYS) -> DataFrame:
    """Summaries of every source present in ``sources``, one row each."""
    parts = [duplicate_summary(sources[name], name, cols) for name, cols in keys if name in sources]
    return reduce(DataFrame.unionByName, parts)


def duplicate_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_report({name: read_source(spark, data_dir, name) for name, _ in SOURCE_KEYS})
