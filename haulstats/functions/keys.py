"""Key and sort expressions for stops and route-days."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulstats.functions.values import month_of

ROUTE_DAY = ("route", "stop_date")


def has_route_day() -> Column:
    """Return whether both route-day key columns are non-null. Empty strings are valid keys."""
    return F.col("route").isNotNull() & F.col("stop_date").isNotNull()


def route_day_id() -> Column:
    """Concatenate route and date with an underscore.

    For output only: ``a_b, c`` and ``a, b_c`` collide, so group and join on both columns instead.
    """
    return F.concat("route", F.lit("_"), "stop_date")


def log_position() -> Column:
    """Return a numeric sort key that orders log records by ``line_id``, then ``record_no``.

    Unlike a struct, the key is fixed-width, so ``min`` can use a hash aggregate.
    """
    return F.col("line_id").cast("decimal(19,0)") * 2**31 + F.col("record_no")


def salt_bucket(id_column: str) -> Column:
    """Return one of 4,096 salts for splitting skewed groups. Nearby ids share a salt to keep small groups together."""
    return F.pmod(F.xxhash64(F.shiftright(id_column, 8)), F.lit(4096))


def month_clustering_key() -> Column:
    """Return a key that clusters stored route-days by month, since late data only affects recent months."""
    return month_of(F.col("stop_date"))


def folder_name(text: Column) -> Column:
    """Build a readable folder name that uniquely identifies ``text`` on any file system.

    The hash suffix prevents collisions for values that are empty, very long, or differ only in case or Unicode form.
    """
    slug = F.substring(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "_"), 1, 40)
    return F.concat(slug, F.lit("--"), F.substring(F.sha2(text, 256), 1, 32))
