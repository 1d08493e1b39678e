"""Map extracted job titles to standard titles.

The tagger extracts the job: 'Data Engineer' from 'Berlin Sr. Data Engineer II, Payments'. Its
modifiers are kept, so 'Civil Engineer' stays distinct from 'Engineer'. This module reorders
inverted titles, expands abbreviations and uses a glossary to merge translations of the same title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretrace.functions.text import empty_to_null, text_key
from hiretrace.functions.wording import job_key, expand_abbreviations
from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.scratch import materialize

# Minimum number of agreeing labels needed to learn a glossary entry.
MIN_LABELS = 2


def standardize_titles(
    tagged_texts: DataFrame, labels: DataFrame, glossary: DataFrame
) -> DataFrame:
    """Return each tagged ``text`` with its ``canonical_title``, ``level`` and ``is_standard``.

    The title comes from the ``glossary`` entry for the job's ``phrase``, falling back to a majority
    vote of ``labels`` and then to the most common spelling. It is null if the text has no job.
    ``is_standard`` is true if any label uses the title. ``tagged_texts`` must include all labelled
    texts.
    """
    jobs = _normalize_inverted_titles(
        tagged_texts.withColumn("job", expand_abbreviations("job"))
    )
    jobs = materialize(
        jobs.select("text", "level", "job", job_key("job").alias("phrase")), "jobs"
    )
    labels = labels.selectExpr("link_text AS text", "standard_title")
    labels = labels.dropna(subset="standard_title")
    glossary_titles = glossary.groupBy(
        job_key(expand_abbreviations(text_key("phrase"))).alias("phrase")
    )
    glossary_titles = glossary_titles.agg(F.max("standard_title").alias("given"))
    title_lookup = (
        _get_canonical_spellings(jobs)
        .join(glossary_titles, "phrase", "left")
        .join(
            _learn_glossary(skew_safe_join(labels, jobs, "text", "inner")),
            "phrase",
            "left",
        )
        .select(
            "phrase",
            empty_to_null(F.coalesce("given", "learnt", "spelling")).alias("entry"),
        )
    )
    standard_titles = labels.groupBy(text_key("standard_title").alias("key"))
    standard_titles = standard_titles.agg(
        F.mode("standard_title", deterministic=True).alias("standard")
    )
    title_lookup = title_lookup.join(
        standard_titles, text_key("entry") == F.col("key"), "left"
    )
    return skew_safe_join(jobs, title_lookup, "phrase").select(
        "text",
        F.coalesce("standard", "entry").alias("canonical_title"),
        "level",
        F.isnotnull("standard").alias("is_standard"),
    )


def _normalize_inverted_titles(tagged_texts: DataFrame) -> DataFrame:
    """Read 'Engineer, Civil' as 'Civil Engineer', but leave a team out as in 'Engineer, Payments'.

    What follows the comma belongs to the job if the two are a job elsewhere. It also does if it
    follows no other job, while the word before it ends the names of others.
    """
    has_comma = F.expr("""
        array_contains(transform(words, (w, at) ->
            w.tag = 'team' AND trim(w.gap) = ',' AND get(words, at - 1).tag IN ('job', 'level')
        ), true)""")
    reordered_title = F.when(
        has_comma & ~F.col("job").contains(" "), F.concat_ws(" ", "team", "job")
    )
    df = tagged_texts.withColumns(
        {
            "inverted": reordered_title,
            "whole": F.lower(reordered_title),
            "head": F.lower("job"),
            "aside": F.lower("team"),
        }
    )
    multiword_titles = df.filter("head LIKE '% %'").select("head").distinct()
    known_titles = multiword_titles.selectExpr("head AS whole", "true AS is_job")
    head_nouns = multiword_titles.selectExpr(
        "substring_index(head, ' ', -1) AS head", "true AS is_general"
    )
    teams = df.groupBy("aside").agg((F.min("head") < F.max("head")).alias("is_team"))
    df = skew_safe_join(
        skew_safe_join(
            skew_safe_join(df, known_titles, "whole"), head_nouns.distinct(), "head"
        ),
        teams,
        "aside",
    )
    normalized_title = F.expr(
        "if(is_job OR is_general AND NOT is_team, inverted, NULL)"
    )
    return df.withColumn("job", F.coalesce(normalized_title, "job"))


def _get_canonical_spellings(jobs: DataFrame) -> DataFrame:
    """Return the most common ``spelling`` of each ``phrase``, preferring mixed case.

    An acronym is expanded if it matches the initials of exactly one job title.
    """
    mixed_case_job = F.expr("if(job NOT IN (lower(job), upper(job)), job, NULL)")
    spelling = F.coalesce(
        *(F.mode(col, deterministic=True) for col in (mixed_case_job, "job"))
    )
    spellings = (
        jobs.dropna(subset="phrase").groupBy("phrase").agg(spelling.alias("spelling"))
    )
    acronym = F.regexp_replace(F.lower("spelling"), r"(\S)\S* ?", "$1").alias("phrase")
    long_forms = spellings.filter("spelling LIKE '% %'").groupBy(acronym)
    long_forms = long_forms.agg(
        F.expr("if(count(*) = 1, max(spelling), NULL) AS long_form")
    )
    return spellings.join(long_forms, "phrase", "left").selectExpr(
        "phrase",
        "coalesce(if(spelling = upper(spelling), long_form, NULL), spelling) AS spelling",
    )


def _learn_glossary(labelled_jobs: DataFrame) -> DataFrame:
    """Select the ``learnt`` title for each ``phrase`` by majority vote; empty means no job."""
    votes = labelled_jobs.groupBy("phrase", "standard_title").count()
    top_titles = votes.groupBy("phrase").agg(
        F.max(F.struct("count", "standard_title")).alias("best"),
        F.sum("count").alias("labels"),
    )
    majority_titles = top_titles.filter(
        f"best.count >= {MIN_LABELS} AND 2 * best.count > labels"
    )
    return majority_titles.selectExpr("phrase", "best.standard_title AS learnt")
