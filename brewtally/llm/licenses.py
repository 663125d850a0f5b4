"""License detection by TF-IDF cosine similarity to templates, with directory-level inheritance.

In any file, the candidate notices are comment blocks, single lines, and the run of consecutive
lines most similar to each template, regardless of paragraph boundaries. In a license file, the full
text and its paragraphs are also candidates. Each distinct notice is scored once, by a sparse join
with the templates on term. Only passages that provably cannot reach `min_cosine` are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    arrays_overlap,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    every,
    explode,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from brewtally.llm.grouping import salted_join
from brewtally.llm.license_runs import RunFinder
from brewtally.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from brewtally.llm.runtime import settle, ship_package_to_workers
from brewtally.llm.words import empty_if_null
from brewtally.operators.joins import skew_safe_join

MIN_COSINE = 0.6
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:\A|/)(?:(?:un)?licen[sc]e|copying)(?:-[\w.-]+|\.(?:txt|md|rst|lesser))?\z"
)
_COMMENT_BLOCK_PATTERN = "|".join(
    [
        r"(?s:/\*.*?(?:\*/|\z))",
        r"(?s:<!--.*?(?:-->|\z))",
        r'(?s:""".*?(?:"""|\z))',
        r"(?dm:(?:^[ \t]*+(?:#|//|--|;|%).*+\n?)++)",
    ]
)
# Match words and version numbers. Skip articles and years, which do not help identify a license.
_TERM_PATTERN = r"\b(?!(?:the|an?|\d{4})\b)(?:\d++(?:\.\d++)*+|\p{L}[\p{L}\d]*+)"
# A heading such as "Version 2.0" is similar to some license titles but does not identify a license.
_VERSION_TERM_PATTERN = r"\A(?:version|[\d. ])++\z"
_ROUNDING_TOLERANCE = 1e-8


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _terms(text: Column) -> Column:
    """Return all unigrams and bigrams in the text."""

    def add_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(get(words, i - 1), lit(" "), word)
        )
        return concat(words, array_compact(bigrams))

    # Bind the words to a lambda argument so the text is tokenized once, not once per bigram.
    return transform(array(_tokenize(text)), add_bigrams)[0]


def _prefilter_terms(postings: DataFrame, min_cosine: float) -> Column:
    """Return prefilter terms: a passage needs at least one to reach `min_cosine` with any template.

    By Cauchy-Schwarz, the cosine is at most the norm of the normalized template restricted to the
    shared terms. Each template's shortest terms, which are the most likely in ordinary text, are
    excluded as long as their cumulative norm stays below `min_cosine`.
    """
    shortest_first = Window.partitionBy("template").orderBy(length("term"), "term")
    cumulative_norm = sqrt(F.sum(col("weight") ** 2).over(shortest_first))
    weights = postings.select("term", inline("postings")).withColumn(
        "reach", cumulative_norm
    )
    rows = (
        weights.filter(col("reach") >= min_cosine - _ROUNDING_TOLERANCE)
        .select("term")
        .collect()
    )
    return split(lit("\n".join(sorted({row.term for row in rows}))), "\n")


def _candidate_runs(text: Column, postings: DataFrame, min_cosine: float) -> Column:
    """Return the `first` line and `size` of each candidate run, or null if nothing can match."""
    ship_package_to_workers(postings.sparkSession)
    terms = postings.withColumn(
        "is_version", col("term").rlike(_VERSION_TERM_PATTERN)
    ).collect()
    finder = RunFinder(sorted(terms), min_cosine - _ROUNDING_TOLERANCE)
    find_runs_udf = arrow_udf(
        lambda texts: finder.candidates(texts), "array<struct<first: int, size: int>>"
    )
    return find_runs_udf(transform(split(text, "\n"), _tokenize))


def _extract_notices(
    text: Column, runs: Column, is_license_file: Column, prefilter_terms: Column
) -> Column:
    def extract_runs(lines: Column) -> Column:
        return transform(
            runs, lambda run: array_join(F.slice(lines, run.first + 1, run.size), "\n")
        )

    lines = split(text, "\n")
    comments = regexp_extract_all(text, lit(_COMMENT_BLOCK_PATTERN), 0)
    run_texts = coalesce(transform(array(lines), extract_runs)[0], array())
    all_passages = concat(
        run_texts, comments, array(text), split(text, r"\n[ \t\r]*+\n")
    )
    headers = concat(
        run_texts,
        F.filter(comments, lambda c: arrays_overlap(_terms(c), prefilter_terms)),
    )
    return array_distinct(
        when(is_license_file, all_passages).when(runs.isNotNull(), headers)
    )


def _term_frequencies(passages: DataFrame, key: str) -> DataFrame:
    """Return `key`, `term` and sublinear `tf` for the unigrams and bigrams of each `passage`.

    Terms are sorted and counted within each row to avoid a shuffle.
    """

    def count_terms(terms: Column) -> Column:
        def get_run_end(term: Column, i: Column) -> Column:
            return when(~term.eqNullSafe(get(terms, i + 1)), i + 1)

        def to_frequencies(ends: Column) -> Column:
            def to_frequency(end: Column, run_index: Column) -> Column:
                count = end - coalesce(get(ends, run_index - 1), lit(0))
                return struct(
                    get(terms, end - 1).alias("term"), (1 + log(count)).alias("tf")
                )

            return transform(ends, to_frequency)

        return transform(
            array(array_compact(transform(terms, get_run_end))), to_frequencies
        )[0]

    sorted_terms = sort_array(_terms(col("passage")))
    return passages.select(key, inline(transform(array(sorted_terms), count_terms)[0]))


def _template_postings(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index: `term`, `idf` across licenses, and L2-normalized `postings`."""
    template_structs = [
        struct(lit(name).alias("license"), lit(text).alias("passage"))
        for name, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    exploded = spark.range(1, numPartitions=1).select(
        posexplode(array(*template_structs))
    )
    passages = exploded.select(
        struct("pos", "col.license").alias("template"), "col.passage"
    )
    n_licenses = size(collect_set("template.license").over(Window.partitionBy("term")))
    terms = _term_frequencies(passages.coalesce(1), "template").withColumn(
        "idf", 1 + log(len(templates) / n_licenses)
    )
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    postings = collect_list(struct("template", "weight")).alias("postings")
    return (
        terms.withColumn("weight", weight / norm).groupBy("term", "idf").agg(postings)
    )


def _match_templates(
    notices: DataFrame, postings: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best template match per `notice` as a `finding`; stronger findings sort higher.

    Deduplicating notices is the only shuffle, since every later grouping key includes `notice`.
    """
    template_terms = postings.withColumn(
        "is_version", col("term").rlike(_VERSION_TERM_PATTERN)
    )
    terms = _term_frequencies(notices.dropDuplicates(["notice"]), "notice")
    terms = terms.join(broadcast(template_terms), "term", "left")
    # Out-of-vocabulary terms, such as names, get the same IDF as terms common to all licenses.
    terms = terms.withColumn("own", col("tf") * coalesce("idf", lit(1.0)))
    exploded_postings = posexplode_outer("postings").alias("place", "posting")
    # Count each term toward the norm exactly once, whether it has many postings or none.
    squared_weight = when(coalesce("place", lit(0)) == 0, col("own") ** 2)
    dot_products = (
        terms.select("notice", "is_version", "own", exploded_postings)
        .groupBy("notice", col("posting.template").alias("template"))
        .agg(
            F.sum(col("own") * col("posting.weight")).alias("product"),
            F.sum(squared_weight).alias("squares"),
            every("is_version").alias("is_bare_version"),
        )
        .withColumn("norm", sqrt(F.sum("squares").over(Window.partitionBy("notice"))))
        .filter("NOT is_bare_version")
    )
    cosine = F.round(col("product") / col("norm"), 9).alias("cosine")
    license_id = col("template.license").alias("license")
    # Rank a license grant above the "All rights reserved" line that many licenses start with. Then
    # rank a full header above its individual lines, which may mention other licenses.
    evidence = F.round(col("product") * cosine, 6).alias("evidence")
    finding = struct(
        (license_id != ALL_RIGHTS_RESERVED).alias("grants"),
        evidence,
        license_id,
        cosine,
    )
    matches = dot_products.filter(cosine >= min_cosine)
    return matches.groupBy("notice").agg(
        max_by(finding, struct(cosine, license_id)).alias("finding")
    )


def _detect_content_licenses(
    scanned: DataFrame, postings: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the strongest `finding` for each distinct `content` hash that has a match."""
    notices = scanned.select("content", explode("notices").alias("passage"))
    notices = notices.withColumn("notice", unhex(md5("passage")))
    matches = _match_templates(notices.drop("content"), postings, min_cosine)
    findings = skew_safe_join(
        notices.drop("passage").distinct(), matches, ["notice"], "inner"
    )
    return findings.groupBy("content").agg(F.max("finding").alias("finding"))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Find the nearest license file (`governs`) for each `directory` by joining on ancestors."""
    declared = F.max(struct("finding", "path")).alias("declared")
    licenses_by_dir = files.filter("is_licence_file").groupBy(
        col("directory").alias("ancestor")
    )
    directories = files.groupBy("directory").agg(F.count("*").alias("members"))
    depths = sequence(lit(0), array_size("directory"))
    ancestors = transform(depths, lambda depth: F.slice("directory", 1, depth))
    dir_ancestors = directories.withColumn("ancestor", explode(ancestors))
    return (
        skew_safe_join(
            dir_ancestors, licenses_by_dir.agg(declared), ["ancestor"], "inner"
        )
        .groupBy("directory", "members")
        .agg(max_by("declared", size("ancestor")).alias("governs"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `path`, `license`, `cosine`, `basis` and `declared_in` for each row.

    `basis` is `header` or `licence_file` if the license comes from the file itself, `inherited` if
    it comes from the nearest enclosing directory with a license file, and otherwise `none`, with
    null findings. A license file that matches no template, even an empty file, applies
    `NOASSERTION` to its subtree. Ties are broken by the greatest license name, then path.

    Null text is treated as empty. A row with a null path belongs to no directory. Duplicate rows
    and rows with null ids are preserved. `templates` maps license names to template texts and is
    the only data broadcast.
    """
    path = col(path_column).cast("string")
    text = empty_if_null(col(text_column))
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    dir_parts = split(regexp_replace(path, r"(?:\A|/)[^/]*+\z", ""), "/")
    postings = settle(_template_postings(files.sparkSession, templates))
    prefilter_terms = _prefilter_terms(postings, min_cosine)
    with_runs = files.select(
        col(id_column).alias("doc_id"),
        path.alias("path"),
        F.filter(dir_parts, lambda name: ~name.isin("", ".")).alias("directory"),
        is_license_file.alias("is_licence_file"),
        text.alias("text"),
    ).withColumn("runs", _candidate_runs(col("text"), postings, min_cosine))
    notices = _extract_notices(
        col("text"), col("runs"), col("is_licence_file"), prefilter_terms
    )
    with_notices = with_runs.withColumn("notices", notices).drop("text", "runs")
    scanned = settle(with_notices.withColumn("content", unhex(md5(to_json("notices")))))
    findings = settle(_detect_content_licenses(scanned, postings, min_cosine))
    metadata = scanned.drop("notices")
    detected = skew_safe_join(
        metadata.filter("content IS NOT NULL"), findings, ["content"]
    ).unionByName(metadata.filter("content IS NULL"), allowMissingColumns=True)
    resolved = salted_join(
        detected,
        settle(_resolve_inherited_licenses(detected)),
        "directory",
        col("path"),
        "left",
    )

    has_own_license = col("is_licence_file") | col("finding").isNotNull()
    source = when(has_own_license, struct("finding", "path")).otherwise(col("governs"))
    license_id = coalesce(
        source["finding"]["license"], when(source.isNotNull(), UNRECOGNISED)
    )
    basis = (
        when(col("is_licence_file"), "licence_file")
        .when(has_own_license, "header")
        .when(source.isNotNull(), "inherited")
        .otherwise("none")
    )
    return resolved.select(
        "doc_id",
        "path",
        license_id.alias("license"),
        source["finding"]["cosine"].alias("cosine"),
        basis.alias("basis"),
        source["path"].alias("declared_in"),
    )
