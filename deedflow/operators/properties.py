"""Finding all transfers of one property, however each clerk wrote its address.

An address is taken apart into house number, street name, kind of street and
unit.  Misspelt street names are led back to the name that the town uses most
among those one slip away, so transfers can then be grouped by equal parts;
only street names are ever compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.operators.comparables import coordinates
from deedflow.session import materialize

#: Kinds of street as they are written, and what they stand for.
STREET_KINDS = {
    "st": "st", "str": "st", "street": "st", "ave": "ave", "av": "ave", "avenue": "ave", "rd": "rd", "road": "rd", "ln": "ln", "lane": "ln",
    "dr": "dr", "drv": "dr", "drive": "dr", "ct": "ct", "court": "ct", "pl": "pl", "place": "pl", "blvd": "blvd", "boulevard": "blvd",
    "ter": "ter", "terrace": "ter", "cir": "cir", "circle": "cir", "hwy": "hwy", "highway": "hwy", "pkwy": "pkwy", "parkway": "pkwy",
}
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinoooooouuuuyy"

UNIT = r"(?:\b(?:unit|apartment|apt|suite|ste)\b[. ]*#?|#) *([0-9a-z]+(?: *- *[0-9a-z]+)?)\b"

PROPERTY = ["town", "number", "unit", "street"]


def plain(text: Column | str) -> Column:
    """Lower case, without accents, white space as single spaces."""
    return F.trim(F.regexp_replace(F.translate(F.lower(text), ACCENTED, PLAIN), r"\s+", " "))


def address_parts(transfers: DataFrame) -> DataFrame:
    """Transfers with ``PROPERTY`` and ``kind``; an address without a house number or a name gives NULL for these."""
    text = transfers.withColumns({"_town": plain("town"), "_text": plain("address")})
    unit = F.regexp_replace(F.regexp_extract("_text", UNIT, 1), "[^0-9a-z]", "")
    words = F.split(F.trim(F.regexp_replace(F.regexp_replace("_text", UNIT, " "), "[^0-9a-z]+", " ")), " ")
    kinds = F.create_map(*[F.lit(x) for pair in STREET_KINDS.items() for x in pair])
    split = text.select(*transfers.columns, "_town", unit.alias("unit"), words.alias("_words")).withColumn(
        "kind", F.when(F.size("_words") > 2, F.try_element_at(kinds, F.element_at("_words", -1))))
    name = F.array_join(F.slice("_words", F.lit(2), F.size("_words") - F.when(F.col("kind").isNull(), 1).otherwise(2)), "")
    number = F.regexp_extract(F.element_at("_words", 1), r"^[0-9]+[a-z]?$", 0)
    complete = (F.col("_town") != "") & (F.size("_words") > 1) & (number != "") & (name != "")
    return split.select(*[F.when(complete, c).alias(a) for c, a in ((F.col("_town"), "_place"), (number, "number"), (name, "street"))],
                        "unit", "kind", *transfers.columns).drop("town").withColumnRenamed("_place", "town")


def street_spellings(parts: DataFrame) -> DataFrame:
    """``town``, ``street`` and ``_right``: misspelt street names with the name that they stand for.

    Two names one slip apart (a wrong, missing, extra or swapped letter) are
    equal once the right letter is left out of one or both.  Of the names next
    to it, a name stands for the most used; a name used more than these is
    right.  Streets of different names are too far apart to meet.
    """
    names = materialize(parts.where("street is not null").groupBy("town", "street").agg(F.count("*").alias("n")), "street-names")
    places = F.sequence(F.lit(0), F.length("street"))
    keys = names.select("town", "street", "n", F.explode(F.array_distinct(F.transform(
        places, lambda i: F.concat(F.substring("street", F.lit(1), i - 1), F.substring("street", i + 1, F.length("street")))))).alias("key"))
    a, b = keys.alias("a"), keys.alias("b")
    apart = F.levenshtein(F.col("a.street"), F.col("b.street"))
    letters = [F.array_sort(F.split(f"{side}.street", "")) for side in "ab"]
    one_slip = (apart == 1) | ((apart == 2) & (letters[0] == letters[1]))
    pairs = (a.join(b, (F.col("a.town") == F.col("b.town")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.street") != F.col("b.street")))
             .where(one_slip).select("a.town", "a.street", F.col("a.n").alias("n"), F.col("b.street").alias("other"), F.col("b.n").alias("other_n")).distinct())
    # Of equally used names the one with most neighbours is right: slips are next to it, but not to each other.
    degrees = pairs.groupBy("town", "street").agg(F.count("*").alias("degree"))
    ranked = pairs.join(degrees, ["town", "street"]).join(degrees.select("town", F.col("street").alias("other"), F.col("degree").alias("other_degree")), ["town", "other"])
    own, other = F.struct("n", "degree", "street"), F.struct(F.col("other_n").alias("n"), F.col("other_degree").alias("degree"), F.col("other").alias("street"))
    return ranked.where(other > own).groupBy("town", "street").agg(F.max(other)["street"].alias("_right"))


def agrees(a: str, b: str) -> Column:
    """Whether two descriptions of a building can be of one: what both know is the same, but for measuring errors."""
    def known(test: Column) -> Column:
        return F.coalesce(test, F.lit(True))

    return (known(F.col(f"{a}.year_built") == F.col(f"{b}.year_built"))
            & known(F.abs(F.col(f"{a}.living_area") - F.col(f"{b}.living_area")) <= 0.05 * F.col(f"{b}.living_area"))
            & known((F.abs(F.col(f"{a}.lon") - F.col(f"{b}.lon")) < 0.001) & (F.abs(F.col(f"{a}.lat") - F.col(f"{b}.lat")) < 0.001)))


def with_missing_kinds(parts: DataFrame) -> DataFrame:
    """Fill in the kind of street where an address lacks it and only one known property with its other parts fits the building."""
    lon, lat = coordinates("location")
    located = parts.withColumns({"lon": lon, "lat": lat})
    lacking = located.where("kind is null and street is not null").alias("a")
    known = located.where("kind is not null and street is not null").groupBy(*PROPERTY, "kind").agg(
        *[F.max(c).alias(c) for c in ("year_built", "living_area", "lon", "lat")]).alias("b")
    same = F.lit(True)
    for column in PROPERTY:
        same = same & (F.col(f"a.{column}") == F.col(f"b.{column}"))
    found = (lacking.join(known, same & agrees("a", "b")).groupBy("a.transfer_id")
             .agg(F.min("b.kind").alias("_kind"), F.count("*").alias("_fitting")).where("_fitting = 1").drop("_fitting"))
    return parts.join(found, "transfer_id", "left").withColumn("kind", F.coalesce("kind", "_kind")).drop("_kind")


def same_property_links(transfers: DataFrame) -> DataFrame:
    """``transfer_id``, ``property_id`` (the lowest transfer of the same property) and how many ``transfers`` it has.

    ``transfers``: transfer_id, town, address, year_built, living_area and
    location.  Different towns, house numbers or units are never linked.  A
    transfer without a complete address stays alone.
    """
    parts = materialize(address_parts(transfers), "address-parts")
    named = (parts.join(street_spellings(parts), ["town", "street"], "left")
             .withColumn("street", F.coalesce("_right", "street")).drop("_right"))
    placed = with_missing_kinds(materialize(named, "named-streets"))
    written = F.concat_ws("|", *PROPERTY, F.coalesce("kind", F.lit("")))
    alone = F.concat(F.lit("#"), F.col("transfer_id").cast("string"))
    keyed = materialize(placed.select("transfer_id", F.when(F.col("street").isNotNull(), written).otherwise(alone).alias("property")), "properties")
    groups = keyed.groupBy("property").agg(F.min("transfer_id").alias("property_id"), F.count("*").alias("transfers"))
    return keyed.join(groups, "property").select("transfer_id", "property_id", "transfers")
