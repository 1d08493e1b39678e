"""Index city, region and country names, and resolve place mentions to a location."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.wording import detokenize, phrase_key, tokenize
from hiretrace.sources.scratch import materialize

LARGE_CITY_POPULATION = 100_000

# Regions that addresses use instead of a country, and their postal abbreviations, by ISO code.
REGIONS = {
    "US": "Alabama, Alaska, Arizona, Arkansas, California, Colorado, Connecticut, Delaware,"
    " Florida, Georgia, Hawaii, Idaho, Illinois, Indiana, Iowa, Kansas, Kentucky, Louisiana, Maine,"
    " Maryland, Massachusetts, Michigan, Minnesota, Mississippi, Missouri, Montana, Nebraska,"
    " Nevada, New Hampshire, New Jersey, New Mexico, New York, North Carolina, North Dakota, Ohio,"
    " Oklahoma, Oregon, Pennsylvania, Rhode Island, South Carolina, South Dakota, Tennessee, Texas,"
    " Utah, Vermont, Virginia, Washington, West Virginia, Wisconsin, Wyoming",
    "CA": "Alberta, British Columbia, Manitoba, New Brunswick, Newfoundland and Labrador,"
    " Nova Scotia, Ontario, Prince Edward Island, Quebec, Saskatchewan",
    "AU": "New South Wales, Queensland, South Australia, Tasmania, Victoria, Western Australia",
    "GB": "England, Northern Ireland, Scotland, Wales",
}
REGION_CODES = {
    "US": "AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS MT NC ND"
    " NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY",
    "CA": "AB BC MB NB NL NS ON PE QC SK",
    "AU": "ACT NSW QLD SA TAS VIC WA",
}
SHORT_COUNTRY_NAMES = {"UAE": "AE", "UK": "GB", "USA": "US"}

# Placeholder populations for areas, so that a country ranks above a region with the same name.
_COUNTRY, _REGION = 1, 0


def index_places(gazetteer: DataFrame) -> DataFrame:
    """Map each ``phrase`` to its ``cities``, largest first, and the countries of its ``areas``.

    ``kind`` is 'city', 'town', 'country' or 'region'. Postal abbreviations and ISO codes stay
    uppercase, with kind 'state' if any region uses them and 'code' otherwise. ``length`` is the
    name's token count. Countries, regions and codes are indexed even if the gazetteer is empty.
    """
    spellings = F.array_append(
        F.coalesce("other_names", F.array()), F.col("place_name")
    )
    is_city = F.col("place_kind") == "city"
    names = gazetteer.select(
        F.explode(F.array_compact(spellings)).alias("name"),
        "country",
        F.when(is_city, F.col("place_name")).alias("city"),
        F.coalesce(F.when(is_city, F.col("population")), F.lit(_COUNTRY)).alias("size"),
        F.lit(False).alias("is_code"),
    ).union(_build_default_areas(gazetteer.sparkSession))

    phrase = (
        F.when(F.col("is_code"), F.col("name"))
        .otherwise(phrase_key("name"))
        .alias("phrase")
    )
    largest_per_country = names.groupBy(
        phrase, "is_code", "country", F.isnull("city")
    ).agg(
        F.max(F.struct("size", "city", "country")).alias("place"),
        F.max(F.size(tokenize("name"))).alias("length"),
    )
    # The collected list is bounded: a name has at most two entries per country.
    ranked = largest_per_country.groupBy("phrase", "is_code").agg(
        F.sort_array(F.collect_list("place"), asc=False).alias("places"),
        F.max("length").alias("length"),
    )
    is_large = f"places[0].size >= {LARGE_CITY_POPULATION}"
    indexed = ranked.selectExpr(
        "phrase",
        "length",
        "filter(places, place -> place.city IS NULL).country AS areas",
        f"filter(places, place -> isnotnull(place.city) AND ({is_large} OR size(areas) = 0)) cities",
        f"""CASE
            WHEN is_code THEN if(array_min(places.size) = {_REGION}, 'state', 'code')
            WHEN size(cities) > 0 THEN if({is_large}, 'city', 'town')
            ELSE if(places[0].size = {_REGION}, 'region', 'country')
        END AS kind""",
    )
    return materialize(indexed.filter("phrase != ''"), "places")


def resolve_place(names: Column) -> Column:
    """Resolve the place names in a text to a struct of ``city``, ``is_listed`` and ``country``.

    Each element of ``names`` has the ``kind``, ``cities`` and ``areas`` of its phrase. The first
    gazetteer city is used, falling back to the first run of unmatched words. An explicit country or
    region overrides the city's country and disambiguates cities with the same name. A code that
    does not match the preceding city is treated as a region code. A region followed by such a code
    is treated as a city, as in 'New York, NY'.
    """

    def resolve(names: Column) -> Column:
        def is_unlisted_city(name: Column, index: Column) -> Column:
            code = F.get(names, index + 1)
            has_state = (code["kind"] == "state") & ~F.array_contains(
                name["areas"], code["word"]
            )
            return (name["kind"] == "word") | (name["kind"] == "region") & has_state

        city_match = F.get(F.filter(names, lambda name: F.size(name["cities"]) > 0), 0)
        unlisted = F.filter(names, is_unlisted_city)
        first_run = F.filter(
            unlisted, lambda name: name["part"] == F.get(unlisted, 0)["part"]
        )
        areas = F.filter(
            names, lambda n: ~n.eqNullSafe(city_match) & (F.size(n["areas"]) > 0)
        )
        countries = F.flatten(areas["areas"])
        first_area = F.get(areas, 0)
        candidates = F.filter(
            city_match["cities"],
            lambda city: F.array_contains(countries, city["country"]),
        )
        best_match = F.get(F.concat(candidates, city_match["cities"]), 0)
        city = F.coalesce(best_match["city"], detokenize(first_run))
        region_countries = F.array_except(
            first_area["areas"], F.array(first_area["word"])
        )
        country = F.coalesce(
            F.get(candidates, 0)["country"],
            F.when(
                city.isNotNull() & (first_area["kind"] == "state"),
                F.get(region_countries, 0),
            ),
            F.get(countries, 0),
            best_match["country"],
        )
        is_listed = city_match.isNotNull().alias("is_listed")
        return F.struct(city.alias("city"), is_listed, country.alias("country"))

    # Bind the names through a single-element array so that they are evaluated only once.
    return F.transform(F.array(names), resolve)[0]


def _build_default_areas(spark: SparkSession) -> DataFrame:
    locale = getattr(spark._jvm, "java.util.Locale")
    english = locale.ENGLISH
    codes = list(locale.getISOCountries())
    countries = {locale("", code).getDisplayCountry(english): code for code in codes}
    areas = [
        (*entry, _COUNTRY, False) for entry in (countries | SHORT_COUNTRY_NAMES).items()
    ]
    areas += [(code, code, _COUNTRY, True) for code in codes]
    areas += [
        (n, code, _REGION, False)
        for code, ns in REGIONS.items()
        for n in ns.split(", ")
    ]
    areas += [
        (n, code, _REGION, True)
        for code, ns in REGION_CODES.items()
        for n in ns.split()
    ]
    table = pa.table(list(zip(*areas)), ["name", "country", "size", "is_code"])
    return spark.createDataFrame(table).selectExpr(
        "name", "country", "null", "size", "is_code"
    )
