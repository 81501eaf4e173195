"""Detect the license of every file in a directory tree, using only built-in Spark functions.

Headers and license files are converted to sparse TF-IDF vectors of word unigrams and bigrams, then
matched to the template with the highest cosine similarity. A file with no declared license inherits
from the license file in its nearest ancestor folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reelstar.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from reelstar.operators.joins import lookup_join
from reelstar.sources.scratch import materialize

MIN_SIMILARITY = 0.6
UNRECOGNISED = "NOASSERTION"

# Only texts with a license keyword are scanned for headers; header lines can match either list.
_LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "creative commons",
    "cc by",
    "cc0",
    "gpl",
)
_BOILERPLATE_KEYWORDS = (
    "version",
    "software",
    "terms",
    "condition",
    "warrant",
    "liab",
    "damage",
    "distribut",
    "contribut",
    "notice",
    "purpose",
    "provided",
    "without",
    "copy",
)

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[sc]e|copying|copyright)([-_][^/.]*|\.lesser)?(\.(md|txt|rst))?$"
_KEYWORD_LINE_PATTERN = (
    rf"(?=[^\n]*?(?:{'|'.join(_LICENSE_KEYWORDS + _BOILERPLATE_KEYWORDS)}))[^\n]*+\n?"
)
_HEADER_PATTERN = rf"(?md)^(?:{_KEYWORD_LINE_PATTERN})++"
_WORD_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"


def builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in license templates as ``license`` and ``text`` columns."""
    rows = [
        struct(lit(spdx).alias("license"), lit(text).alias("text"))
        for spdx, text in TEMPLATES
    ]
    return spark.range(1).select(inline(array(*rows)))


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity`` and ``inherited_from`` for each row.

    A header is a run of lines containing license keywords, anywhere in the text. The first
    recognised header is used, but any license grant takes precedence over "all rights reserved".
    A license file that matches no template is ``NOASSERTION``, and files under it inherit that
    instead of falling back to a parent folder. If a folder has several license files, the best
    match is used.

    ``inherited_from`` is the path of the inherited license file, or null if the file declares its
    own license. Files with a null path inherit nothing, and files with no license get nulls.
    """
    scanned = materialize(_extract_passages(files))
    passages = scanned.select(
        "row", posexplode("passages").alias("position", "passage")
    )
    unique_passages = materialize(
        passages.select(_passage_hash(), col("passage").alias("text")).distinct()
    )
    matches = _match_templates(unique_passages, templates).filter(
        col("similarity") >= min_similarity
    )
    precedence = struct(col("license") == ALL_RIGHTS_RESERVED, "position")
    file_licenses = materialize(
        lookup_join(
            passages.select("row", "position", _passage_hash()), matches, "wording"
        )
        .groupBy("row")
        .agg(min_by(struct("license", "similarity"), precedence).alias("own"))
    )
    fallback = when(col("is_license_file"), UNRECOGNISED)
    classified = scanned.join(file_licenses, "row", "left").withColumns(
        {
            "license": coalesce("own.license", fallback),
            "similarity": col("own.similarity"),
        }
    )
    declared = struct(
        "license", "similarity", lit(None).cast("string").alias("inherited_from")
    )
    resolved = when(col("license").isNotNull(), declared).otherwise(col("inherited"))
    with_inherited = lookup_join(
        classified, _resolve_folder_licenses(classified), "folder", "left"
    )
    return with_inherited.withColumn("finding", resolved).select(
        "doc_id", "path", "finding.*"
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract each file's folder and candidate license passages.

    The first passage is the full text for a license file, or the concatenated headers for any other
    file that has more than one. The individual headers follow.
    """
    path = col("path")
    text = col("text")
    headers = col("headers")
    lowercased = files.select("doc_id", path.cast("string"), lower(text).alias("text"))
    has_keyword = greatest(*[text.contains(keyword) for keyword in _LICENSE_KEYWORDS])
    header_matches = when(
        has_keyword, regexp_extract_all(text, lit(_HEADER_PATTERN), 0)
    ).otherwise(array())
    all_headers = when(size(headers) > 1, concat_ws(" ", headers))
    full_passage = when(path.rlike(_LICENSE_FILE_PATTERN), text).otherwise(all_headers)
    path_parts = array_remove(array_remove(split(path, "/"), ""), ".")
    return lowercased.withColumn("headers", header_matches).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "path",
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias("folder"),
        path.rlike(_LICENSE_FILE_PATTERN).alias("is_license_file"),
        array_compact(array_prepend(headers, full_passage)).alias("passages"),
    )


def _passage_hash() -> Column:
    return sha2("passage", 256).alias("wording")


def _term_frequencies(texts: DataFrame, key: str) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` of each unigram and bigram in ``text``."""
    words = col("words")
    next_words = F.slice(words, 2, size(words))
    bigrams = zip_with(
        words, next_words, lambda left, right: concat(left, lit(" "), right)
    )
    return (
        texts.withColumn(
            "words", regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
        )
        .select(key, explode(concat(words, array_compact(bigrams))).alias("term"))
        .groupBy(key, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the ``license`` and cosine ``similarity`` of each passage's best-matching template.

    IDF is computed from the templates only, so each file's result is independent of other files.
    Out-of-vocabulary terms, such as author names, get the minimum IDF.
    """
    weight = col("tf") * coalesce("idf", lit(1.0))
    norm = sqrt(F.sum(weight * weight)).alias("norm")
    variants = templates.select("license", "text").dropna().distinct()
    variants = variants.withColumn(
        "template", struct("license", xxhash64("text").alias("variant"))
    )
    template_tf = materialize(_term_frequencies(variants, "template"))
    idf = 1 + log((1 + variants.count()) / (1 + count("*")))
    term_idf = materialize(template_tf.groupBy("term").agg(idf.alias("idf")))
    template_terms = template_tf.join(term_idf, "term")
    postings = materialize(
        template_terms.join(
            template_terms.groupBy("template").agg(norm), "template"
        ).select("term", "template", (weight / col("norm")).alias("template_weight"))
    )

    passage_terms = lookup_join(
        _term_frequencies(passages, "wording"), term_idf, "term", "left"
    )
    best_matches = (
        lookup_join(passage_terms, postings, "term")
        .groupBy("wording", "template")
        .agg(F.round(F.sum(weight * col("template_weight")), 9).alias("product"))
        .groupBy("wording")
        .agg(F.max(struct("product", "template.license")).alias("best"))
    )
    similarity = F.round(col("best.product") / col("norm"), 6).alias("similarity")
    norms = passage_terms.groupBy("wording").agg(norm)
    return best_matches.join(norms, "wording").select(
        "wording", "best.license", similarity
    )


def _resolve_folder_licenses(files: DataFrame) -> DataFrame:
    """Resolve each ``folder``'s license from the nearest license file in it or an ancestor."""
    license_info = struct("license", "similarity", col("path").alias("inherited_from"))
    is_low_priority = col("license").isin(ALL_RIGHTS_RESERVED, UNRECOGNISED)
    precedence = struct(is_low_priority, -zeroifnull("similarity"), "path", "license")
    folder_licenses = (
        files.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(min_by(license_info, precedence).alias("grant"))
    )
    ancestors = (
        files.select("folder")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), array_size("folder"))))
        .withColumn("ancestor", F.slice("folder", 1, col("depth")))
    )
    ancestor_licenses = lookup_join(ancestors, folder_licenses, "ancestor")
    return ancestor_licenses.groupBy("folder").agg(
        max_by("grant", "depth").alias("inherited")
    )
