"""Reports over the consumers table: statuses, contacts, regions, ages and campaign audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.contacts import email_is_valid, email_norm, phone_digits, trimmed_lower
from tidemark.operators.clusters import connected_components
from tidemark.operators.joins import join_with_small_side
from tidemark.plans.history import status_history_intervals
from tidemark.plans.loads import conditional_upsert
from tidemark.sources.inputs import read_consumer_state, read_table


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Consumers per current status."""
    return read_consumer_state(spark, folder).groupBy("status").agg(F.count(F.lit(1)).alias("consumers"))


def status_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Consumers by creation year and status, with a subtotal per year and a grand total."""
    rolled = read_consumer_state(spark, folder).rollup("created_at_year", "status").agg(
        F.count(F.lit(1)).alias("consumers"), F.grouping_id().alias("_level")
    )
    level = F.when(F.col("_level") == 0, "year_status").when(F.col("_level") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "created_at_year", "status", "consumers")


def verification_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Consumers per email verification status, and how many carry a verification time."""
    return read_consumer_state(spark, folder).groupBy("email_verification_status").agg(
        F.count(F.lit(1)).alias("consumers"),
        F.count_if(F.col("email_verified_at").isNotNull()).alias("with_time"),
    )


def closed_then_reopened(spark: SparkSession, folder: str) -> DataFrame:
    """Consumers who were closed and later reopened: a retained closed_at on a non-closed row."""
    return read_consumer_state(spark, folder).filter(
        F.col("closed_at").isNotNull() & (F.col("status") != "closed")
    ).select("id", "status", "closed_at", "updated_at")


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised email addresses held by two or more consumers, with their ids in order."""
    state = read_consumer_state(spark, folder).select("id", email_norm("email").alias("email_norm"))
    return (
        state.filter(F.col("email_norm").isNotNull())
        .groupBy("email_norm")
        .agg(F.countDistinct("id").alias("consumers"), F.array_sort(F.collect_set("id")).alias("ids"))
        .filter(F.col("consumers") >= 2)
    )


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Consumers per email domain (text after the last '@'), and how many are verified."""
    state = read_consumer_state(spark, folder).withColumn("_email", trimmed_lower("email"))
    return (
        state.filter(F.col("_email").contains("@"))
        .groupBy(F.substring_index("_email", "@", -1).alias("domain"))
        .agg(
            F.count(F.lit(1)).alias("consumers"),
            F.count_if(F.col("email_verification_status") == "verified").alias("verified"),
        )
    )


def consumers_by_address_state(spark: SparkSession, folder: str) -> DataFrame:
    """Consumers per normalised address state (NULL or empty as one group) and status."""
    state = read_consumer_state(spark, folder)
    region = trimmed_lower("address_state")
    return state.groupBy(F.when(region != "", region).alias("address_state")).agg(
        F.count(F.lit(1)).alias("consumers"),
        F.count_if(F.col("status") == "enabled").alias("enabled"),
        F.count_if(F.col("status") == "disabled").alias("disabled"),
        F.count_if(F.col("status") == "closed").alias("closed"),
    )


# Upper bounds (exclusive) of the age bands; the last band is open.
AGE_BANDS = ((18, "<18"), (25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))
OPEN_AGE_BAND = "65+"


def age_band_counts(spark: SparkSession, folder: str, as_of: str = "2025-01-01") -> DataFrame:
    """Consumers and enabled consumers per age band on ``as_of`` (whole years completed)."""
    on = F.lit(as_of).cast("date")
    dob = F.col("date_of_birth")
    had_birthday = (F.month(on) > F.month(dob)) | (
        (F.month(on) == F.month(dob)) & (F.dayofmonth(on) >= F.dayofmonth(dob))
    )
    age = F.year(on) - F.year(dob) - F.when(had_birthday, 0).otherwise(1)
    band = F.when(dob.isNull() | (dob > on), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, F.lit(label))
    band = band.otherwise(F.lit(OPEN_AGE_BAND))
    return read_consumer_state(spark, folder).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("consumers"),
        F.count_if(F.col("status") == "enabled").alias("enabled"),
    )


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group consumer accounts that share a normalised email or phone digits, transitively.

    cluster_id is the smallest id of the cluster and cluster_size its number of ids.
    """
    return persons(read_consumer_state(spark, folder))


def persons(consumers: DataFrame) -> DataFrame:
    """The accounts of any consumers table grouped as in :func:`identity_clusters`."""
    state = consumers.select("id", "email", "phone")
    links = state.select(
        F.col("id").alias("node"), F.concat(F.lit("e:"), email_norm("email")).alias("link_key")
    ).unionByName(
        state.select(F.col("id").alias("node"), F.concat(F.lit("p:"), phone_digits("phone")).alias("link_key"))
    )
    components = connected_components(state.select(F.col("id").alias("node")), links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def _campaign_rules(spark: SparkSession, folder: str) -> DataFrame:
    campaigns = read_table(spark, folder, "campaigns")
    return campaigns.select(
        "campaign_id",
        F.explode(F.array_distinct("statuses")).alias("_target_status"),
        F.transform("address_states", lambda s: trimmed_lower(s)).alias("_regions"),
        "verified_only", "born_from", "born_to", "sources",
    )


def campaign_audience(spark: SparkSession, folder: str) -> DataFrame:
    """For every campaign, the consumers it may mail and their normalised email.

    Consumers match on status, region, verification, birth date and source, and need
    a well-formed email.
    """
    return audience(read_consumer_state(spark, folder), _campaign_rules(spark, folder))


def audience(consumers: DataFrame, rules: DataFrame) -> DataFrame:
    """The consumers of any consumers table that campaigns may mail, as in :func:`campaign_audience`.

    A status may hold most consumers, so its rows are spread over many tasks where Spark does
    not broadcast the rules.
    """
    consumers = consumers.select(
        "id", "status", "address_state", "email_verification_status", "date_of_birth", "source",
        F.regexp_replace("email", r"^\s+|\s+$", "").alias("_email"),
    ).filter(F.col("_email").isNotNull() & F.coalesce(email_is_valid("_email"), F.lit(False)))
    region = trimmed_lower(consumers["address_state"])
    condition = (
        (rules["_regions"].isNull() | F.coalesce(F.array_contains(rules["_regions"], region), F.lit(False)))
        & (~rules["verified_only"] | (consumers["email_verification_status"] == "verified"))
        & (
            (rules["born_from"].isNull() & rules["born_to"].isNull())
            | (
                consumers["date_of_birth"].isNotNull()
                & (rules["born_from"].isNull() | (consumers["date_of_birth"] >= rules["born_from"]))
                & (rules["born_to"].isNull() | (consumers["date_of_birth"] <= rules["born_to"]))
            )
        )
        & (rules["sources"].isNull() | F.coalesce(F.array_contains(rules["sources"], consumers["source"]), F.lit(False)))
    )
    matched = join_with_small_side(
        consumers, rules, [("status", "_target_status")], condition, salt_key="id"
    )
    return matched.select("campaign_id", "id", F.lower("_email").alias("email"))


def campaign_mailing_list(spark: SparkSession, folder: str) -> DataFrame:
    """For every campaign, one address per person, from freshly loaded consumers.

    A person is a group of accounts that share an email or phone, as in :func:`identity_clusters`;
    person_id is the smallest of their ids, also if the campaign may not mail that account. Of the
    accounts it may mail, the one updated last is taken (ties: the smallest id) and all are counted.
    """
    consumers = conditional_upsert(spark, folder)
    mailable = audience(consumers, _campaign_rules(spark, folder))
    people = persons(consumers).select("id", F.col("cluster_id").alias("person_id"))
    accounts = mailable.join(people.join(consumers.select("id", "updated_at"), "id"), "id")
    # The least of these is the newest account; one without an update time comes last.
    newest_first = F.struct(F.col("updated_at").isNull(), -F.unix_micros("updated_at"), "id", "email")
    return (
        accounts.groupBy("campaign_id", "person_id")
        .agg(F.min(newest_first).alias("_newest"), F.count(F.lit(1)).alias("accounts"))
        .select("campaign_id", "person_id", "_newest.id", "_newest.email", "accounts")
    )


STATUSES = ("enabled", "disabled", "closed")


def status_counts_at_campaign_start(spark: SparkSession, folder: str) -> DataFrame:
    """How many consumers were enabled, disabled and closed when each campaign was defined.

    Every change of a consumer's status adds one to the new status and takes one from the old, so a
    count at an instant is a running total. Changes are summed per day and, on days when campaigns
    were defined, per stretch up to the next of their times; only these sums are put in order.
    """
    runs = status_history_intervals(spark, folder)
    steps = runs.select("status", F.col("valid_from").alias("at"), F.lit(1).alias("step")).unionByName(
        runs.filter(F.col("valid_to").isNotNull()).select("status", F.col("valid_to").alias("at"), F.lit(-1).alias("step"))
    ).withColumn("day", F.to_date("at"))
    campaigns = read_table(spark, folder, "campaigns").select("campaign_id", "created_at")
    moments = campaigns.select("created_at").distinct().withColumn("day", F.to_date("created_at"))
    stretches = moments.select(
        "day", "created_at", F.lag("created_at").over(Window.partitionBy("day").orderBy("created_at")).alias("_after")
    )
    steps = steps.withColumnRenamed("day", "_day")
    in_stretch = (steps["at"] <= stretches["created_at"]) & (
        stretches["_after"].isNull() | (steps["at"] > stretches["_after"])
    )
    # Steps after a day's last campaign have no created_at; they count from the next day on.
    sums = (
        join_with_small_side(steps, stretches, [("_day", "day")], in_stretch, how="left")
        .groupBy(F.col("_day").alias("day"), "created_at", "status")
        .agg(F.sum("step").alias("step"))
    )
    asked = moments.select("day", "created_at", F.explode(F.array(*map(F.lit, STATUSES))).alias("status"))
    so_far = Window.partitionBy("status").orderBy("day", F.col("created_at").asc_nulls_last())
    totals = sums.unionByName(asked.withColumn("step", F.lit(0))).select(
        "created_at", "status", F.sum("step").over(so_far).alias("consumers")
    )
    at_moments = totals.filter(F.col("created_at").isNotNull()).distinct()
    return campaigns.join(at_moments, "created_at").select("campaign_id", "created_at", "status", "consumers")


def campaign_audience_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Audience size and distinct addresses per campaign, including campaigns with no audience."""
    sizes = campaign_audience(spark, folder).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("audience"), F.countDistinct("email").alias("distinct_emails")
    )
    campaigns = read_table(spark, folder, "campaigns").select("campaign_id", "name")
    return campaigns.join(sizes, "campaign_id", "left").select(
        "campaign_id",
        "name",
        F.coalesce("audience", F.lit(0)).cast("long").alias("audience"),
        F.coalesce("distinct_emails", F.lit(0)).cast("long").alias("distinct_emails"),
    )


STATUS_COUNTS_SQL = "SELECT status, count(*) AS consumers FROM consumer_state GROUP BY status"

STATUS_ROLLUP_SQL = """
SELECT CASE GROUPING(created_at_year, status) WHEN 0 THEN 'year_status' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       created_at_year, status, count(*) AS consumers
FROM consumer_state
GROUP BY ROLLUP (created_at_year, status)
"""

VERIFICATION_STATUS_COUNTS_SQL = """
SELECT email_verification_status, count(*) AS consumers, count(email_verified_at) AS with_time
FROM consumer_state GROUP BY email_verification_status
"""

CLOSED_THEN_REOPENED_SQL = """
SELECT id, status, closed_at, updated_at FROM consumer_state
WHERE closed_at IS NOT NULL AND status <> 'closed'
"""

DUPLICATE_EMAILS_SQL = """
WITH n AS (SELECT id, lower(trim(email)) AS email_norm FROM consumer_state)
SELECT email_norm, count(DISTINCT id) AS consumers, list_sort(list(DISTINCT id)) AS ids
FROM n WHERE email_norm IS NOT NULL AND email_norm <> ''
GROUP BY email_norm HAVING count(DISTINCT id) >= 2
"""

EMAIL_DOMAIN_COUNTS_SQL = """
WITH n AS (SELECT lower(trim(email)) AS e, email_verification_status AS v FROM consumer_state)
SELECT string_split(e, '@')[-1] AS domain, count(*) AS consumers,
       count(*) FILTER (WHERE v = 'verified') AS verified
FROM n WHERE contains(e, '@') GROUP BY 1
"""

CONSUMERS_BY_ADDRESS_STATE_SQL = """
SELECT NULLIF(lower(trim(address_state)), '') AS address_state, count(*) AS consumers,
       count(*) FILTER (WHERE status = 'enabled') AS enabled,
       count(*) FILTER (WHERE status = 'disabled') AS disabled,
       count(*) FILTER (WHERE status = 'closed') AS closed
FROM consumer_state GROUP BY 1
"""

AGE_BAND_COUNTS_SQL = """
WITH a AS (
  SELECT status, date_of_birth AS d,
         2025 - year(date_of_birth)
           - CASE WHEN month(date_of_birth) > 1 OR (month(date_of_birth) = 1 AND day(date_of_birth) > 1)
                  THEN 1 ELSE 0 END AS age
  FROM consumer_state
), b AS (
  SELECT status, CASE WHEN d IS NULL OR d > DATE '2025-01-01' THEN 'unknown'
                      WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
                      WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
                      ELSE '65+' END AS band
  FROM a
)
SELECT band, count(*) AS consumers, count(*) FILTER (WHERE status = 'enabled') AS enabled FROM b GROUP BY band
"""

CAMPAIGN_AUDIENCE_SQL = """
SELECT c.campaign_id, s.id, lower(trim(s.email)) AS email
FROM campaigns c JOIN consumer_state s ON list_contains(c.statuses, s.status)
WHERE (c.address_states IS NULL
       OR list_contains(list_transform(c.address_states, lambda x: lower(trim(x))), lower(trim(s.address_state))))
  AND (NOT c.verified_only OR s.email_verification_status = 'verified')
  AND ((c.born_from IS NULL AND c.born_to IS NULL)
       OR (s.date_of_birth IS NOT NULL
           AND (c.born_from IS NULL OR s.date_of_birth >= c.born_from)
           AND (c.born_to IS NULL OR s.date_of_birth <= c.born_to)))
  AND (c.sources IS NULL OR list_contains(c.sources, s.source))
  AND trim(s.email) IS NOT NULL
  AND regexp_full_match(trim(s.email), '[A-Za-z0-9+_.-]+@(.+)')
"""

CAMPAIGN_AUDIENCE_SIZES_SQL = f"""
WITH a AS ({CAMPAIGN_AUDIENCE_SQL})
SELECT c.campaign_id, c.name, count(a.id) AS audience, count(DISTINCT a.email) AS distinct_emails
FROM campaigns c LEFT JOIN a ON a.campaign_id = c.campaign_id
GROUP BY c.campaign_id, c.name
"""
