"""Extract postings that have no link of their own, or only generic link text such as 'Apply now'.

:mod:`~hiretrace.functions.records` parses each page into groups of records with aligned columns.
This module tags every distinct cell, scores each group's columns to find the title and location,
and classifies the group as postings or other content (people, perks, menus). Like the tagger, the
classifier is initialized with preset weights and trained on labelled pages.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiretrace.functions.postings import extract_labelled_location
from hiretrace.functions.text import SPACE, contains_any, text_key
from hiretrace.functions.urls import has_identifier, host_of, resolve_url, url_key
from hiretrace.functions.wording import (
    EMPLOYMENT_TYPES,
    GENDER_MARKERS,
    OCCUPATIONS,
    first_matching_label,
    matches_whole_word,
    is_joining_separator,
)
from hiretrace.operators.crf import Labeller
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.tagging import MAX_EXAMPLES, tag_texts
from hiretrace.rules import JOB_HREF_WORDS
from hiretrace.sources.scratch import materialize

# Link text is generic if it points to multiple distinct URLs on at least this number, and this
# fraction, of the pages where it appears.
MIN_GENERIC_PAGES, MIN_GENERIC_SHARE = 2, 1 / 3

# Patterns for table column headers and heading topics. The first matching topic is used.
TITLE_HEADERS = "(?:job )?title|job|position|role|vacancy|opening|stelle|poste|puesto"
LOCATION_HEADERS = (
    "(?:job )?locations?|city|office|place|where|(?:stand)?ort|lieu|ubicación"
)
HEADING_TOPICS = {
    "perks": "why|perks|benefits|values|we offer|vorteile|avantages",
    "jobs": "jobs|join|hiring|openings|positions|roles|vacancies|stellen\\w*|emplois?|postes"
    "|wir suchen|nous recrutons|trabaja con nosotros",
    "people": "team|people|leadership|founders|colleagues|meet|testimonials|équipe"
    "|(?<!job )board|advisors|investors",
    "news": "news|blog|press releases|articles|stories|awards",
    "business": "our (?:services|products|customers|clients|partners|projects)",
}
# These phrases indicate postings regardless of the rest of the heading, and apply to subheadings.
VACANCY_HEADINGS = (
    "(?:open|current|available|latest) (?:jobs|roles|positions|opportunities)|openings|vacancies"
    "|offene stellen|stellenangebote|offres d['’]emploi|ofertas de empleo|vacantes|vacatures|vagas"
)

# The initial log-odds that a group lists postings is the sum of its feature weights.
_CARD_FEATURE_WEIGHTS = (
    {"headed": 4, "known": 3, "occupations": 1, "some": -2, "none": -3},
    {"with facts": 1.5, "bare": 0},
    {"cards": 0, "lines": -1.5, "single": -1.5},
)
_LINK_FEATURE_WEIGHTS = (
    {"numbered": 1, "unnumbered": -1},
    {"job address": 0.5, "other address": -2},
    {"to a posting": 3.5, "to another page": -1, "to no page": 0},
)
_EXTRA_FEATURE_WEIGHTS = {
    "about jobs": 2.5,
    "about perks": -3.5,
    "about people": -3.5,
    "about news": -3.5,
    "about business": -3.5,
    "with employment types": 2,
    "names first": -8,
}

_GROUP_KEY = ["fetch_id", "group_no"]
_SEPARATORS = " -–—·•|,"
_LISTING_LINK_PATTERN = (
    r"(?iu)^\d+\z|\b(?:all|jobs|roles|positions|openings|vacancies|careers)\b"
)


def read_cells(
    pages: DataFrame, known_titles: DataFrame, places: DataFrame
) -> DataFrame:
    """Explode ``record_groups`` to one row per cell, classify its text and materialize the result.

    ``known_titles`` contains the ``text`` of confirmed postings.
    """
    groups = pages.select("*", F.posexplode("record_groups").alias("group_no", "g"))
    groups = (
        groups.select(*_GROUP_KEY, "url_key", "g.*")
        .withColumn("topic", _classify_topic())
        .drop("section")
    )
    records = groups.select("*", F.inline("records")).drop("records")
    records = records.withColumn("job_url", resolve_url("url_key", "href"))
    cells = records.select("*", F.inline("cells")).drop("cells")
    is_sentence = F.col("text").rlike(r"\p{L}{4}[.!?]\z|(?: \p{Ll}+)[.!?]\z|。\z")
    cells = materialize(cells.withColumn("is_sentence", is_sentence), "cells")

    texts = cells.filter("is_link OR NOT is_sentence").select(
        "text", host_of("url_key")
    )
    texts = texts.union(known_titles.selectExpr("text", "NULL")).toDF("text", "host")
    tagged = tag_texts(texts.withColumn("context", F.lit("title")), places)
    tagged = tagged.withColumn("job", F.lower("job"))
    known_jobs = tagged.join(known_titles, "text", "semi").selectExpr(
        "job", "true AS is_listed_job"
    )
    only_place_names = (
        "forall(words, w -> w.kind IN ('city', 'town', 'region', 'country', 'state'))"
    )
    is_known = F.expr(
        "job IS NOT NULL AND (is_listed_job OR level IS NOT NULL)"
    ).eqNullSafe(True)
    is_location_only = "job IS NULL AND coalesce(city, country, work_mode) IS NOT NULL"
    # Gender markers only appear in job titles.
    is_known |= F.isnotnull("job") & F.exists(
        "words", lambda w: matches_whole_word(w["word"], GENDER_MARKERS)
    )
    is_place = F.expr(f"{is_location_only} OR {only_place_names}")
    # The occupation comes last, or before the department as in 'Head of Sales'.
    has_occupation = F.col("job").rlike(
        rf"(?iu)(?:^| )(?:{OCCUPATIONS})(?:\z| (?:of|de) )"
    )
    text_features = skew_safe_join(tagged, known_jobs.distinct(), "job").select(
        "text",
        is_known.alias("is_known"),
        (is_known | has_occupation).alias("is_occupation"),
        F.isnotnull("job").alias("has_job"),
        (is_place & ~is_known | extract_labelled_location("text").isNotNull()).alias(
            "is_place"
        ),
        F.expr(
            "job IS NULL AND exists(words, w -> w.kind IN ('notice', 'term')) AS is_terms"
        ),
        _split_title_and_location().alias("line"),
    )
    return materialize(
        skew_safe_join(cells, text_features, "text").fillna(False), "cells"
    )


def extract_titled_records(cells: DataFrame) -> DataFrame:
    """Return records that have a title, with their ``location`` and their group's ``features``.

    ``is_named`` is true if any of the record's link texts contains the title. Single-line records
    such as 'Welder - Leeds' are split into title and location.
    """
    group_window = Window.partitionBy(*_GROUP_KEY)
    record_window, column_window = (
        Window.partitionBy(*_GROUP_KEY, name) for name in ("start", "field")
    )
    is_title_header, is_location_header = (
        matches_whole_word("text", h) for h in (TITLE_HEADERS, LOCATION_HEADERS)
    )
    is_first_record = F.col("start") == F.min("start").over(group_window)
    # Some tables have no header cells and put their headers in the first row.
    is_only_header = F.bool_or(is_title_header).over(record_window)
    is_only_header &= F.count_if(is_title_header).over(group_window) == 1
    is_title_candidate = (
        "NOT (is_place OR is_terms OR is_sentence OR in_list AND position > start)"
    )
    rows = (
        cells.filter("NOT is_link")
        .repartition(*_GROUP_KEY)
        .withColumn("is_header", F.col("is_header") | is_first_record & is_only_header)
        .withColumn(
            "is_titled",
            F.bool_or(F.col("is_header") & is_title_header).over(column_window),
        )
        .withColumn(
            "is_placed",
            F.bool_or(F.col("is_header") & is_location_header).over(column_window),
        )
        .filter("NOT is_header")
        .withColumn("may_be_title", F.expr(is_title_candidate))
    )

    def match_rate(condition: str) -> Column:
        return F.avg(F.expr(f"int({condition})")).over(column_window)

    is_person_name = r"position = start AND NOT is_known AND text RLIKE r'^(?:\p{Lu}[\p{Ll}.]+ ?){2,3}$'"
    title_score = F.struct(
        "is_titled",
        match_rate("may_be_title AND is_occupation").alias("occupations"),
        match_rate("may_be_title AND is_known").alias("known"),
        match_rate("may_be_title AND has_job").alias("possible"),
        (-F.avg(F.expr("position - start")).over(column_window)).alias("earliness"),
        "field",
    )
    location_score = F.struct(
        "is_placed", match_rate("is_place").alias("places"), "field"
    )
    rows = rows.withColumns({"as_title": title_score, "as_place": location_score})
    rows = rows.withColumns(
        {
            "people": match_rate(is_person_name),
            "titles": F.max("as_title").over(group_window),
            "places": F.max("as_place").over(group_window),
            "has_facts": F.bool_or(F.expr("is_place OR is_terms OR is_placed")).over(
                group_window
            ),
            "has_types": F.bool_or(matches_whole_word("text", EMPLOYMENT_TYPES)).over(
                group_window
            ),
            "is_single": F.min("start").over(group_window)
            == F.max("start").over(group_window),
            "has_fields": F.bool_or(F.expr("position > start")).over(group_window),
        }
    )
    starts_with_person = F.bool_or(
        F.expr("people > 0.5 AND field != titles.field")
    ).over(group_window)
    in_location_column = (
        "field = places.field AND (places.is_placed OR places.places > 0)"
    )
    is_location = (
        f"is_place OR {in_location_column} AND NOT (is_terms OR is_sentence OR in_link)"
    )
    record_columns = (
        "start",
        "end",
        "href",
        "job_url",
        "heading",
        "titles",
        "has_facts",
        "is_single",
    )
    records = (
        rows.withColumn("names_first", starts_with_person)
        .groupBy(
            *_GROUP_KEY,
            *record_columns,
            "topic",
            "has_fields",
            "has_types",
            "names_first",
        )
        .agg(
            F.expr("""
                min((position, text, line))
                FILTER (WHERE field = titles.field AND may_be_title) AS top"""),
            F.expr(
                f"""
                min_by(text, (NOT is_place, field != places.field, position))
                FILTER (WHERE field != titles.field AND ({is_location})) AS location"""
            ),
            F.expr("collect_list(lower(text)) FILTER (WHERE in_link) AS link_texts"),
        )
    )
    layout_feature = F.expr("""
        concat_ws(', ', CASE
                WHEN titles.is_titled THEN 'headed'
                WHEN titles.known >= 0.5 THEN 'known'
                WHEN titles.occupations > 0.5 THEN 'occupations'
                ELSE if(titles.occupations > 0, 'some', 'none')
            END,
            if(has_facts, 'with facts', 'bare'),
            if(is_single, 'single', if(has_fields, 'cards', 'lines')))""")
    person_feature = F.expr(
        "if(names_first AND NOT titles.is_titled, 'names first', NULL)"
    )
    employment_feature = F.when(F.col("has_types"), "with employment types")
    heading_feature = F.concat(F.lit("=under "), text_key("heading"))
    features = F.array(
        layout_feature, "topic", person_feature, employment_feature, heading_feature
    )
    line = F.when(~F.col("has_fields"), F.col("top.line"))
    location = F.coalesce(
        extract_labelled_location("location"), F.btrim("location", F.lit(_SEPARATORS))
    )
    # A single-record group that does not start with its title is a page section.
    is_record = "top.position = start OR top IS NOT NULL AND (titles.is_titled OR NOT is_single)"
    return records.filter(is_record).select(
        *_GROUP_KEY,
        *record_columns[:4],
        "top.position",
        F.coalesce(line["title"], "top.text").alias("title"),
        F.coalesce(line["location"], location).alias("location"),
        F.expr(
            "exists(link_texts, text -> contains(text, lower(top.text))) AS is_named"
        ),
        F.expr("has_fields AND (has_facts OR NOT is_single) AS is_card"),
        F.array_compact(features).alias("features"),
    )


def find_generic_links(cells: DataFrame) -> DataFrame:
    """Return the first link per page and target URL, if none of its link texts names a job."""
    links = cells.filter("is_link AND job_url IS NOT NULL").withColumns(
        {"wording": text_key("text"), "job_key": url_key("job_url")}
    )
    has_multiple_urls = F.col("addresses") > 1
    is_generic = (F.count_if(has_multiple_urls) >= MIN_GENERIC_PAGES) & (
        F.avg(has_multiple_urls.cast("int")) >= MIN_GENERIC_SHARE
    )
    generic_texts = (
        links.filter("NOT is_occupation")
        .groupBy("wording", "fetch_id")
        .agg(F.count_distinct("job_key").alias("addresses"))
        .groupBy("wording")
        .agg(is_generic.alias("is_generic"))
        .filter("is_generic")
    )
    first_link = F.min(
        F.struct("position", "group_no", "href", "job_url", "topic", "wording")
    )
    return (
        skew_safe_join(links.filter("job_key != url_key"), generic_texts, "wording")
        .groupBy("fetch_id", "job_key")
        .agg(
            F.expr("every(is_generic IS TRUE OR NOT has_job) AS untitled"),
            first_link.alias("first"),
        )
        .filter(
            F.col("untitled") & ~F.col("first.wording").rlike(_LISTING_LINK_PATTERN)
        )
        .select("fetch_id", "first.*")
    )


def with_link_features(links: DataFrame) -> DataFrame:
    """Add ``features`` to :func:`find_generic_links` rows. Requires an ``is_posting`` column."""
    is_job_url = contains_any(
        F.lower("job_url"), (*JOB_HREF_WORDS, "career", "vacanc", "role")
    )
    link_feature = F.concat_ws(
        ", ",
        F.when(has_identifier(url_key("job_url")), "numbered").otherwise("unnumbered"),
        F.when(is_job_url, "job address").otherwise("other address"),
        F.expr(
            "decode(is_posting, true, 'to a posting', false, 'to another page', 'to no page')"
        ),
    )
    # Menu links also appear under a jobs heading, so that topic is not a useful signal.
    topic = F.nullif("topic", F.lit("about jobs"))
    features = F.array_compact(
        F.array(link_feature, topic, F.concat(F.lit("="), "wording"))
    )
    return links.withColumn("features", features).drop("topic", "wording")


def classify_postings(
    candidates: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the titled records and generic links that are postings not named by any link text.

    ``labels`` contains rows of ``listing_labels``. A group is a positive training example if a
    label matches at least half of its records. Overlapping records resolve to the smallest card,
    and the lines and links inside it are treated as its fields. ``candidates`` is read twice and
    should be materialized.
    """
    model = _build_initial_model()

    def build_sequence(*extra_fields: Column) -> Column:
        flags = F.lit(model.bits(*model.tags)).alias("possible"), F.lit(False).alias(
            "joined"
        )
        return F.array(F.struct("features", *flags, *extra_fields)).alias("sequence")

    def matches_posting(posting: Column) -> Column:
        title_matches = text_key(posting["title"]) == text_key("title")
        return (title_matches | (posting["href"] == F.col("href"))).eqNullSafe(True)

    labelled = candidates.filter("is_named IS NOT TRUE").join(
        labels.dropna(), "fetch_id"
    )
    groups = labelled.groupBy("label_id", *_GROUP_KEY, "features")
    groups = groups.agg(
        F.avg(F.exists("postings", matches_posting).cast("int")).alias("share")
    )
    label_mask = F.when(F.col("share") >= 0.5, model.bits("posting")).otherwise(
        model.bits("other")
    )
    model = model.trained(
        groups.select(build_sequence(label_mask.alias("fitting"))), max_examples
    )

    page_window = Window.partitionBy("fetch_id")
    is_record = F.isnotnull("title")
    overlap_window = Window.partitionBy(
        "fetch_id", "position", F.when(~is_record, F.col("job_url"))
    )
    smallest_card_first = overlap_window.orderBy(
        F.desc("is_card"), F.expr("end - start"), "group_no"
    )
    document_order = page_window.orderBy(
        F.coalesce("start", "position"), F.desc("is_card"), "group_no"
    )
    card_end = F.max(F.when(F.col("is_card"), F.col("end"))).over(document_order)
    url_window = Window.partitionBy("fetch_id", url_key("job_url"))
    return (
        candidates.filter(model.best_tags(build_sequence())[0] == "posting")
        .repartition("fetch_id")
        .withColumn("choice", F.row_number().over(smallest_card_first))
        .filter("choice = 1")
        .withColumns(
            {"card_end": card_end, "has_record": F.bool_or(is_record).over(url_window)}
        )
        .filter("is_card OR (position < card_end) IS NOT TRUE")
        .filter(F.when(is_record, ~F.col("is_named")).otherwise(~F.col("has_record")))
        .select(candidates.columns)
    )


def _classify_topic() -> Column:
    """Classify a group's topic. In a vacancies section, a heading like 'Care team' means jobs."""
    vacancies = {"jobs": VACANCY_HEADINGS}
    perks = {"perks": HEADING_TOPICS["perks"]}
    topic = F.coalesce(
        first_matching_label("heading", vacancies | perks),
        first_matching_label("section", vacancies),
        first_matching_label("heading", HEADING_TOPICS),
    )
    return F.concat(F.lit("about "), topic)


def _split_title_and_location() -> Column:
    """Split tagged text into ``title`` and ``location`` if a delimited location follows the job."""

    def last_index_of(*tags: str) -> Column:
        return F.array_max(
            F.transform("words", lambda w, index: F.when(w["tag"].isin(*tags), index))
        )

    def index_if_location_start(word: Column, index: Column) -> Column:
        is_delimited_location = word["tag"].isin(
            "place", "mode"
        ) & ~is_joining_separator(word["gap"])
        return F.when(
            is_delimited_location & (index > last_index_of("job", "level", "team")),
            index,
        )

    location_start = F.array_min(F.transform("words", index_if_location_start))
    title_tokens = F.transform(
        F.slice("words", 1, location_start), lambda w: F.concat(w["gap"], w["word"])
    )
    title = F.concat(
        F.array_join(title_tokens, ""), F.get("words", location_start)["gap"]
    )
    remainder = F.substr(
        F.regexp_replace("text", f"{SPACE}+", " "), F.length(title) + 1
    )
    # The location ends at the next field separator or at an unmatched closing parenthesis.
    location = F.regexp_replace(remainder, r"^([^(]*)\).*| [-–—·•|] .*", "$1").alias(
        "location"
    )
    title = F.rtrim(title, F.lit(f"{_SEPARATORS}(/")).alias("title")
    return F.when(location_start.isNotNull(), F.struct(title, location))


def _build_initial_model() -> Labeller:
    """Build a model with one weight per feature cross, so training only updates observed ones."""
    weights = dict(_EXTRA_FEATURE_WEIGHTS)
    for feature_groups in (_CARD_FEATURE_WEIGHTS, _LINK_FEATURE_WEIGHTS):
        for combination in map(
            dict, product(*(group.items() for group in feature_groups))
        ):
            weights[", ".join(combination)] = sum(combination.values())
    tag_weights = {feature: {"posting": weight} for feature, weight in weights.items()}
    return Labeller.starting_from(("other", "posting"), tag_weights)
