"""Find records that describe one person, although some details are misspelt, exchanged or mistyped.

Only records that agree in most details are compared. What such an agreement is
worth is learned from the data: the same comparison is made once more with
everyone's birth date moved by a few months. No one can be found that way, so
the pairs it yields show how often a kind of agreement comes about by chance. A
kind counts as the same person where chance explains few of its pairs. Common
names agree by chance more often, so kinds are told apart by how common the
shared names are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import linked_groups
from starloom.operators.joins import bounded_broadcast
from starloom.runtime import stored

DETAILS = ("first_name", "last_name", "gender", "birth_date")
SHIFTS = (97, 194, 291, 388)  # days by which birth dates are moved
MOST_BY_CHANCE = 0.05
KIND = ("names", "dates", "genders", "commonness")


def same_details(first: str = "first_name", last: str = "last_name", born: str = "birth_date") -> Column:
    """The keys of a record: two records with a common key agree in most details.

    They share the birth date and one name and begin the other alike, or have
    both names in either order, or share both names and are born at most a day
    apart.
    """
    days = F.unix_date(born)
    one, other, date = F.col(first), F.col(last), F.col(born).cast("string")
    keys = [
        (date, other, F.left(one, F.lit(2))),
        (date, one, F.left(other, F.lit(1))),
        (date, F.least(one, other), F.greatest(one, other)),
        (F.floor(days / 2).cast("string"), one, other),
        (F.floor((days + 1) / 2).cast("string"), one, other),
    ]
    return F.array(*(F.xxhash64(F.lit(i), *parts) for i, parts in enumerate(keys)))


def agreement() -> list[Column]:
    """The kind of agreement of a pair: names, dates, genders, and how common the names are that both have."""
    same_first, same_last = F.col("a.first_name") == F.col("b.first_name"), F.col("a.last_name") == F.col("b.last_name")
    exchanged = (F.col("a.first_name") == F.col("b.last_name")) & (F.col("a.last_name") == F.col("b.first_name"))
    typos = F.levenshtein("a.first_name", "b.first_name") + F.levenshtein("a.last_name", "b.last_name")
    names = F.when(same_first & same_last, "same").when(exchanged, "exchanged").when(typos <= 2, "misspelt").otherwise("other")
    genders = F.when(F.col("a.gender") == F.col("b.gender"), "same").when(
        F.col("a.gender").isin("M", "F") & F.col("b.gender").isin("M", "F"), "different").otherwise("unknown")
    # The product of the shares of both names, or of the one that is shared, as a power of 4
    rare = F.when(same_first & same_last | exchanged, F.col("a.first_share") * F.col("a.last_share")).when(
        same_last, F.col("a.last_share")).otherwise(F.col("a.first_share"))
    return [names.alias("names"), F.when(F.col("a.born") == F.col("b.born"), "same").otherwise("near").alias("dates"),
            genders.alias("genders"), F.floor(F.log2(rare) / 2).alias("commonness")]


def compared_people(records: DataFrame, record_id: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """Distinct people's details, and the pairs of them that agree in most, with their kinds of agreement.

    ``least`` names a set of details by its smallest record. ``shift`` is 0 for
    real pairs, and otherwise the days by which one birth date was moved.
    """
    complete = " AND ".join(f"{c} IS NOT NULL AND trim({c}) <> ''" for c in ("first_name", "last_name", "birth_date"))
    people = stored(records.where(complete).groupBy(*DETAILS).agg(
        F.min(record_id).alias("least"), F.count(F.lit(1)).alias("records")), "people")
    total = people.count()
    for name in ("first", "last"):
        shares = people.groupBy(f"{name}_name").agg((F.count(F.lit(1)) / max(total, 1)).alias(f"{name}_share"))
        people = people.join(stored(shares, f"{name}-names"), f"{name}_name")
    people = stored(people, "people-with-shares")
    return people, stored(agreeing_pairs(people), "compared-people")


def agreeing_pairs(people: DataFrame) -> DataFrame:
    """The pairs of ``people`` with a common key, with moved birth dates too.

    Stored people look small enough to broadcast, but their keys take up many
    times that memory. So both sides are always shuffled.
    """
    def keyed(shift: Column) -> DataFrame:
        """The people with their keys, and their birth dates moved."""
        moved = people.withColumn("shift", shift).withColumn("born", F.date_add("birth_date", F.col("shift")))
        row = F.struct("least", "records", "first_name", "last_name", "gender", "born", "first_share", "last_share")
        return moved.select("shift", row.alias("row"), F.explode(F.array_distinct(same_details(born="born"))).alias("key"))

    one = keyed(F.lit(0)).select("key", F.col("row").alias("a"))
    other = keyed(F.explode(F.array(*map(F.lit, (0, *SHIFTS))))).select("key", "shift", F.col("row").alias("b"))
    # Equal details are one row; as a pair of their own they stand for all pairs of their records.
    twins = (F.col("a.least") == F.col("b.least")) & (F.col("shift") == 0) & (F.col("a.records") > 1)
    count = F.when(twins, F.col("a.records") * (F.col("a.records") - 1) / 2).otherwise(F.col("a.records") * F.col("b.records"))
    return (one.hint("merge").join(other, "key").where((F.col("a.least") < F.col("b.least")) | twins)
            .select(F.col("a.least").alias("a_id"), F.col("b.least").alias("b_id"), "shift", count.alias("pairs"), *agreement())
            .distinct())


def trusted_kinds(pairs: DataFrame, most_by_chance: float = MOST_BY_CHANCE) -> DataFrame:
    """The kinds of agreement that chance alone explains in at most that share of their pairs."""
    found = F.sum(F.when(F.col("shift") == 0, F.col("pairs")).otherwise(0))
    chance = F.sum(F.when(F.col("shift") != 0, F.col("pairs")).otherwise(0)) / len(SHIFTS)
    return (pairs.where("names <> 'other'").groupBy(*KIND).agg(found.alias("found"), chance.alias("chance"))
            .where((F.col("found") > 0) & (F.col("chance") <= F.col("found") * most_by_chance)).select(*KIND))


def same_people(records: DataFrame, record_id: str = "record_id", most_by_chance: float = MOST_BY_CHANCE) -> DataFrame:
    """Each record with ``person_id``, the smallest record id of its person.

    ``records`` has unique ids, ``first_name``, ``last_name``, ``gender`` and
    ``birth_date``. Ids are no evidence. A record without a name or birth date
    can't be told from others and stays alone.
    """
    people, pairs = compared_people(records, record_id)
    accepted = stored(pairs.where("shift = 0").join(bounded_broadcast(trusted_kinds(pairs, most_by_chance)), list(KIND)),
                      "same-people")
    links = accepted.where("a_id <> b_id").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    roots = linked_groups(links).select(F.col("node").alias("least"), "root")
    # Several records with the same details are one person only if that, too, is more than chance.
    twins = accepted.where("a_id = b_id").select(F.col("a_id").alias("least"), F.lit(True).alias("one"))
    named = stored(people.join(roots, "least", "left").join(twins, "least", "left").select(
        *(F.col(c).alias(f"_{c}") for c in DETAILS), "least", F.coalesce("root", "least").alias("root"),
        (F.col("one") | (F.col("records") == 1)).alias("one")), "named-people")
    same = [F.col(c) == F.col(f"_{c}") for c in DETAILS if c != "gender"]
    known = records.select(record_id, *DETAILS).join(
        named.hint("merge"), [*same, F.col("gender").eqNullSafe(F.col("_gender"))], "left")
    return known.select(record_id, F.when(F.col("one") | (F.col(record_id) == F.col("least")), F.col("root"))
                        .otherwise(F.col(record_id)).alias("person_id"))
