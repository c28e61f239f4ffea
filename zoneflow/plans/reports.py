"""Gold reports over silver tables, and further analyses of the same tables.

Each report is a function ``silver DataFrame → report DataFrame``.  Sorted
reports sort last; text sorts in code-point order (Spark compares UTF-8 bytes).
Counts count rows of silver, where nulls are already 'NA', so an unnamed person
counts and 'NA' forms a group; a person entered in two disciplines counts
twice for their country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.columns import INT_DEFAULT
from zoneflow.operators.aggregates import add_shares, count_by, count_distinct_by, distinct_values
from zoneflow.operators.cleaning import fill_column

# ---- the eight published reports ----------------------------------------------------------


def top_countries_gold(medals: DataFrame) -> DataFrame:
    """Every medal row's country and gold count, most gold first (no limit)."""
    return order_top_countries(fill_column(medals.select("Team_Country", "Gold"), "Gold", INT_DEFAULT))


def order_top_countries(df: DataFrame) -> DataFrame:
    """Most gold first, ties by country in code-point order."""
    return df.orderBy(F.col("Gold").desc(), F.col("Team_Country").asc())


def average_entries_by_gender(entries: DataFrame) -> DataFrame:
    """Each row's female and male share of its total (row-wise, not averaged across rows)."""
    return add_shares(entries, [("Female", "Avg_Female"), ("Male", "Avg_Male")], "Total")


def participants_per_country(athletes: DataFrame) -> DataFrame:
    """Athlete entries (non-null names) per country, by country."""
    return count_by(athletes, "Country", "PersonName", "NumberOfParticipants").orderBy("Country")


def number_of_disciplines(athletes: DataFrame) -> DataFrame:
    """The sorted list of distinct disciplines (a list, not a count)."""
    return distinct_values(athletes, "Discipline").orderBy("Discipline")


def coaches_per_country(coaches: DataFrame) -> DataFrame:
    """Coach rows (non-null names) per country, by country."""
    return count_by(coaches, "Country", "Name", "NumberOfCoaches").orderBy("Country")


def medals_per_country(medals: DataFrame) -> DataFrame:
    """Each medal row's reported total, by country (no sum across rows)."""
    return medals.select("Team_Country", "Total").orderBy("Team_Country", "Total")


def participants_per_discipline(athletes: DataFrame) -> DataFrame:
    """Athlete entries per discipline, by discipline."""
    return count_by(athletes, "Discipline", "PersonName", "NumberOfParticipants").orderBy("Discipline")


def male_and_female_per_discipline(entries: DataFrame) -> DataFrame:
    """Female and male counts of each entries row, by discipline (no sum)."""
    return entries.select("Discipline", "Female", "Male").orderBy("Discipline", "Female", "Male")


# ---- further analyses over silver ---------------------------------------------------------


def top_n_countries_gold(medals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` medal rows with the most gold (a top-k: one sorted pass per partition)."""
    return top_countries_gold(medals).limit(n)


def discipline_count(athletes: DataFrame) -> DataFrame:
    """One row: the number of distinct disciplines (0 for an empty table)."""
    return athletes.agg(F.countDistinct("Discipline").alias("NumberOfDisciplines"))


def disciplines_per_country(athletes: DataFrame) -> DataFrame:
    """Distinct disciplines per country, by country."""
    return count_distinct_by(athletes, "Country", "Discipline", "NumberOfDisciplines").orderBy("Country")


def participants_per_country_discipline(athletes: DataFrame) -> DataFrame:
    """Athlete entries per (country, discipline), sorted by both."""
    return count_by(athletes, ["Country", "Discipline"], "PersonName", "NumberOfParticipants").orderBy(
        "Country", "Discipline"
    )


def teams_per_country(teams: DataFrame) -> DataFrame:
    """Distinct team names per country, by country."""
    return count_distinct_by(teams, "Country", "TeamName", "NumberOfTeams").orderBy("Country")


def multi_discipline_athletes(athletes: DataFrame) -> DataFrame:
    """(PersonName, Country) pairs entered in two or more distinct disciplines."""
    return (
        count_distinct_by(athletes, ["PersonName", "Country"], "Discipline", "NumberOfDisciplines")
        .where(F.col("NumberOfDisciplines") >= 2)
        .orderBy(F.col("NumberOfDisciplines").desc(), "PersonName", "Country")
    )


def coaches_and_participants_by_country(athletes: DataFrame, coaches: DataFrame) -> DataFrame:
    """Athlete rows and coach rows per country, for countries in either table.

    Both sides are aggregated to one row per country before the (outer) join,
    so the join only ever sees the bounded set of countries.
    """
    a = athletes.groupBy("Country").agg(F.count("*").alias("NumberOfParticipants"))
    c = coaches.groupBy("Country").agg(F.count("*").alias("NumberOfCoaches"))
    return (
        a.join(c, "Country", "full_outer")
        .select(
            "Country",
            F.coalesce("NumberOfParticipants", F.lit(0)).cast("bigint").alias("NumberOfParticipants"),
            F.coalesce("NumberOfCoaches", F.lit(0)).cast("bigint").alias("NumberOfCoaches"),
        )
        .orderBy("Country")
    )


def disciplines_and_medals_per_country(athletes: DataFrame, medals: DataFrame) -> DataFrame:
    """Distinct disciplines per athletes' country, with that country's (greatest) medal total."""
    d = count_distinct_by(athletes, "Country", "Discipline", "NumberOfDisciplines")
    m = medals.groupBy(F.col("Team_Country").alias("Country")).agg(F.max("Total").alias("TotalMedals"))
    return d.join(m, "Country", "left").select("Country", "NumberOfDisciplines", "TotalMedals").orderBy(
        "Country"
    )


def delegation_overview(athletes: DataFrame, coaches: DataFrame, teams: DataFrame, medals: DataFrame) -> DataFrame:
    """People, coaches, teams and medals of every country, with all spellings of a country or name merged.

    Names are made distinct before they are normalized and again afterwards, so a country that
    holds most rows is spread over tasks until only its counts are left.
    """
    from zoneflow.functions.text import normalize_name

    kinds = (("Participants", athletes, "PersonName"), ("Coaches", coaches, "Name"), ("Teams", teams, "TeamName"))
    rows = medals.select(F.col("Team_Country").alias("Country"), F.lit("Medals").alias("kind"), F.lit("").alias("name"), "Total")
    for kind, table, name in kinds:
        rows = rows.union(table.select("Country", F.lit(kind), name, F.lit(None).cast("int")))
    key, total = ("Country", "kind", "name"), F.max("Total").alias("Total")
    spelled = rows.groupBy(*key).agg(total)
    merged = spelled.withColumns({c: normalize_name(F.col(c)) for c in ("Country", "name")}).groupBy(*key).agg(total)
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind, _, _ in kinds]
    return merged.groupBy("Country").agg(*counts, F.max("Total").alias("TotalMedals")).orderBy("Country")


def approx_distinct_persons_per_country(athletes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct person names per country (fixed memory per group)."""
    return athletes.groupBy("Country").agg(
        F.approx_count_distinct("PersonName", rsd).cast("bigint").alias("ApproxPersons")
    )


def approx_median_budget_per_discipline(teams: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna estimate of the median non-null budget per discipline (rank error ≤ n/accuracy)."""
    return (
        teams.where(F.col("Budget").isNotNull())
        .groupBy("Discipline")
        .agg(F.percentile_approx("Budget", 0.5, accuracy).cast("bigint").alias("ApproxMedianBudget"))
    )


def orders_per_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and their total price per customer key, with the customer's market segment ('NA' if unknown).

    Orders are summed up before the join, so a customer with very many of them is one row there.
    """
    sums = orders.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("NumberOfOrders"), F.sum("o_totalprice").alias("TotalPrice"))
    segments = customers.groupBy(F.col("c_custkey").alias("o_custkey")).agg(F.min("c_mktsegment").alias("Segment"))
    return sums.join(segments, "o_custkey", "left").select(
        F.col("o_custkey").alias("CustomerKey"),
        F.coalesce("Segment", F.lit("NA")).alias("Segment"),
        "NumberOfOrders",
        "TotalPrice",
    )
