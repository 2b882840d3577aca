"""Detect each file's license from its own notice, falling back to the nearest license file up the directory tree.

A notice consists of the legal sentences found anywhere in a text. It is matched to templates by cosine similarity
over sparse TF-IDF vectors of unigrams and bigrams. IDF is computed from the templates, which are the search corpus,
so a file's result never depends on unrelated files. Only Spark built-in functions are used, and passages are
deduplicated before matching.

A sentence counts as legal text if it could match a template on its own, consists mostly of template terms, or
contains a common legal keyword. A notice is scored at several granularities (full notice, block of consecutive
sentences, sentence and clause) so that the rest of a long text cannot dilute a header. Full license texts form a
separate corpus; otherwise their common words would penalize short notices.

Licenses share most of their wording, so similarity alone is not enough: a passage must also contain one of the
license's names in full. A text that declares a license but matches none is `UNKNOWN` and does not inherit one.

Null text is treated as empty and has no notice. A null path is treated as a file in the repository root, and a null
repository as a regular key. Ties are broken by license name. Each input row, including duplicates, produces
exactly one output row.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.frames import literal_table, null_to_empty
from gridledger.llm.license_templates import (
    DEFAULT_NAMES,
    DEFAULT_TEMPLATES,
    ALL_RIGHTS_RESERVED,
)
from gridledger.operators.joins import attach
from gridledger.session import get_shuffle_partitions
from gridledger.sources.scratch import leaving_only_the_result, materialize

UNKNOWN = "NOASSERTION"
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-_][\w.-]+|\.(txt|md|rst|lesser))?\z"
)
_RIGHTS_RESERVED_PHRASE = "all rights reserved"
# A notice without any of these keywords must match both a phrase and one of the rarest words of the template.
# This avoids false positives such as "Version 2.0" or the German word "mit".
_GRANT_WORDS = (
    *(
        "licen",
        _RIGHTS_RESERVED_PHRASE,
        "warrant",
        "permission",
        "public domain",
        "unencumbered",
        "gpl",
        "cc by",
    ),
    *("released under", "available under"),
)
_LEGAL_WORDS = (
    *_GRANT_WORDS,
    "software",
    "distribut",
    "condition",
    "commons",
    "implied",
    "endorse",
    "any purpose",
)
# Templates longer than this many characters are treated as full license texts.
_FULL_TEXT_CHARS = 2000
# Licenses cite and borrow from each other, so a partial match in a license file must reach this similarity.
# If the file is as long as a full license text, the match must also be a quotation.
_NEAR_VERBATIM_THRESHOLD = 0.9
# Words that do not help distinguish between licenses.
_STOP_WORD_PATTERN = r"\b(a|an|the|this|is|are|work|file|code|project|content|licensed|released|available|under)\b"
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"
# Tokens that may differ between variants of the same license name.
_NAME_NOISE_PATTERN = (
    rf"{_STOP_WORD_PATTERN}|\b(licen[cs]e|version|either|international|v)\b|v(?=[0-9])|(?<=[0-9])\.0\b(?!\.[0-9])"
    r"|\bas\W+published\W+by\W+the\W+free\W+software\W+foundation\b"
)
# A declaration runs from its opening phrase to the word "license" and an optional version, or to the end of the line.
_NAME_AND_VERSION_PATTERN = r"(?:[^\n]|\n(?!\n)){0,80}?licen[cs]e\b(?:\W{0,8}(?:version|v)?\W{0,8}[0-9][0-9.]*)?"
_DECLARATION_PATTERN = (
    rf"\b(?:released|available|distributed) under{_NAME_AND_VERSION_PATTERN}|spdx-license-identifier:[^\n]*"
    rf"|\b(?:licen[cs]ed under|cc[- ]by|creative commons|gnu (?:\w+ )?general public)\b(?:{_NAME_AND_VERSION_PATTERN}|[^\n]*)"
)
# Minimum shared terms for a passage to count as a quotation of a template rather than a mention of its name.
_MIN_QUOTATION_TERMS = 20


@leaving_only_the_result
def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = DEFAULT_TEMPLATES,
    min_similarity: float = 0.5,
    names: Mapping[str, Sequence[str]] = DEFAULT_NAMES,
) -> DataFrame:
    """Return license, similarity, basis, license_path and other_licenses for `files` (doc_id, repo, path, text).

    `templates` holds (license, text) pairs, and `names` maps each license to its aliases. Licenses missing from
    `names` are matched on similarity alone. `basis` is `license_file`, `header`, `inherited` or null, and
    `license_path` is the file the license came from. An unmatched license file is `UNKNOWN` and overrides license
    files in parent directories.

    If a file has several licenses, grants rank above mentions and longer matches above shorter ones. The rest go in
    `other_licenses`. A bare "all rights reserved" is selected only if nothing else is found.
    """
    postings = materialize(
        _build_postings(
            literal_table(files.sparkSession, templates, ["license", "text"])
        )
    )
    # Without `explode`, Spark evaluates an in-memory table during planning, before converting the IN lists to sets.
    texts = files.select(
        "doc_id",
        "repo",
        "path",
        F.explode(F.array(null_to_empty("text"))).alias("text"),
    )
    with_notices = materialize(
        texts.select(
            "doc_id",
            "repo",
            "path",
            _extract_notice(postings, min_similarity).alias("notice"),
        )
    )
    keyed_files = with_notices.withColumn("notice_key", F.unhex(F.sha2("notice", 256)))
    notices = (
        keyed_files.filter("notice <> ''").select("notice_key", "notice").distinct()
    )
    is_license_file = null_to_empty("path").rlike(_LICENSE_FILE_PATTERN)
    flagged_files = keyed_files.drop("notice").withColumn(
        "in_license_file", is_license_file
    )
    matches = _select_best_matches(
        materialize(_extract_candidate_passages(notices, list(dict(templates)), names)),
        postings,
        min_similarity,
    )
    direct_licenses = materialize(
        attach(
            flagged_files, matches, ["notice_key", "in_license_file"], "left"
        ).select(
            "doc_id",
            "repo",
            "path",
            F.regexp_extract(null_to_empty("path"), r"(?s)^.*/", 0).alias("folder"),
            F.coalesce("license", F.when(is_license_file, UNKNOWN)).alias("license"),
            "similarity",
            F.expr("nvl(other_licenses, array()) AS other_licenses"),
            F.when(is_license_file, "license_file")
            .when(F.isnotnull("license"), "header")
            .alias("basis"),
        )
    )
    resolved_sql = "if(basis IS NULL, inherited, struct(license, similarity, basis, path AS license_path)) AS decided"
    with_inherited = attach(
        direct_licenses,
        _resolve_inherited_licenses(direct_licenses),
        ["repo", "folder"],
        "left",
    )
    return with_inherited.selectExpr("*", resolved_sql).select(
        "doc_id", "repo", "path", "decided.*", "other_licenses"
    )


def _extract_notice(postings: DataFrame, min_similarity: float) -> Column:
    """Extract the legal sentences of `text`, one per line, with a blank line wherever other text was skipped.

    By Cauchy-Schwarz, a sentence's cosine similarity to a template is at most the norm of the template vector
    restricted to their shared terms. Using each term's maximum weight, rounded up, gives one bound for all templates.
    """

    def term_in_sql(terms: Sequence[str]) -> str:
        # Terms contain only letters, digits, dots and spaces, so they need no escaping.
        return "term IN ('{}')".format("', '".join(terms))

    squared_weight_bound = F.expr(
        "pow(2, greatest(ceil(2 * log2(array_max(postings.weight))), -8))"
    )
    weight_buckets = sorted(
        postings.groupBy(squared_weight_bound).agg(F.collect_list("term")).collect()
    ) or [(0.0, [])]
    single_word_phrases = [
        row.term
        for row in postings.filter(
            "term NOT LIKE '% %' AND array_max(postings.phrase)"
        ).collect()
    ]
    squared_weight_sql = f"{weight_buckets[0][0]}D"
    for bound, terms in weight_buckets[1:]:
        squared_weight_sql = f"if({term_in_sql(terms)}, {bound}D, {squared_weight_sql})"
    could_match_sql = (
        f"exists(shared, term -> contains(term, ' ') OR {term_in_sql(single_word_phrases)}) AND "
        f"sqrt(aggregate(array_distinct(shared), 0D, (sum, term) -> sum + {squared_weight_sql})) + 1e-6 >= {min_similarity}"
    )
    is_legal_sql = f"3 * size(shared) > 2 * size(terms) OR {could_match_sql} OR {_contains_any_sql('sentence', _LEGAL_WORDS)}"
    shared_terms_sql = f"filter(terms, term -> {term_in_sql([term for _, terms in weight_buckets for term in terms])})"
    notice_line_sql = f"CASE WHEN size(terms) = 0 THEN NULL WHEN {_bind_sql('shared', shared_terms_sql, is_legal_sql)} THEN sentence ELSE '' END"
    sentences_sql = r"split(lower(text), r'\n|[.!?] +(?![0-9])')"
    lines = F.expr(
        f"transform({sentences_sql}, sentence -> {_bind_sql('terms', _terms_sql('sentence'), notice_line_sql)})"
    )
    return F.btrim(
        F.regexp_replace(F.array_join(lines, "\n"), r"\n{3,}", "\n\n"), F.lit("\n")
    )


def _bind_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _contains_any_sql(text: str, words: Sequence[str]) -> str:
    return " OR ".join(f"contains({text}, '{word}')" for word in words)


def _terms_sql(text: str) -> str:
    """Build SQL that extracts unigrams and bigrams from lowercase text after removing stop words."""
    normalized_sql = f"regexp_replace(replace({text}, 'licence', 'license'), r'{_STOP_WORD_PATTERN}', '')"
    bigrams_sql = "array_compact(transform(words, (word, at) -> concat(word, ' ', get(words, at + 1))))"
    return _bind_sql(
        "words",
        f"regexp_extract_all({normalized_sql}, r'{_WORD_PATTERN}', 0)",
        f"concat(words, {bigrams_sql})",
    )


def _compute_term_frequencies(notices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the log-scaled frequency of each term in each `notice`."""
    terms = notices.select(*keys, F.explode(F.expr(_terms_sql("notice"))).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_postings(templates: DataFrame) -> DataFrame:
    """Build an inverted index for each template corpus, with each term's IDF and per-template weights."""
    with_corpus_size = templates.selectExpr(
        "license",
        "xxhash64(text) AS template",
        "lower(text) AS notice",
        f"length(text) > {_FULL_TEXT_CHARS} AS whole",
    ).withColumn("templates", F.count("*").over(Window.partitionBy("whole")))
    idf = 1 + F.log(
        F.col("templates") / F.count("*").over(Window.partitionBy("whole", "term"))
    )
    template_window = Window.partitionBy("license", "template")
    is_bigram = F.col("term").contains(" ")
    return (
        _compute_term_frequencies(
            with_corpus_size, ["license", "template", "whole", "templates"]
        )
        .withColumn("idf", idf)
        .withColumn(
            "weight",
            F.expr("tf * idf")
            / F.sqrt(F.sum(F.expr("pow(tf * idf, 2)")).over(template_window)),
        )
        .withColumn("phrase", is_bigram | (F.count("*").over(template_window) == 1))
        .withColumn(
            "rarest",
            ~is_bigram
            & (
                F.col("idf")
                == F.max(F.when(~is_bigram, F.col("idf"))).over(template_window)
            ),
        )
        .groupBy("whole", "templates", "term", "idf")
        .agg(
            F.collect_list(
                F.struct("license", "template", "weight", "phrase", "rarest")
            ).alias("postings")
        )
    )


def _normalize_license_name(text: Column) -> Column:
    """Lowercase `text`, strip noise tokens, and surround each remaining word with spaces."""
    words = F.regexp_extract_all(
        F.regexp_replace(F.lower(text), _NAME_NOISE_PATTERN, " "),
        F.lit(_WORD_PATTERN),
        0,
    )
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _extract_candidate_passages(
    notices: DataFrame, license_ids: Sequence[str], names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the passages of each notice that are declarations or have candidate licenses, listed in `named`."""
    # "All rights reserved" often appears alongside a license grant, so match the two separately.
    grant_text = F.replace("notice", F.lit(_RIGHTS_RESERVED_PHRASE))
    reserved_text = F.regexp_extract("notice", _RIGHTS_RESERVED_PHRASE, 0)
    passages_by_kind = {
        "entire": F.array(reserved_text, grant_text),
        "part": F.concat(
            *(
                F.split(grant_text, delimiter)
                for delimiter in (r"\n\n", r"\n", r"[\n,;:|()]")
            )
        ),
        "declaration": F.regexp_extract_all(grant_text, F.lit(_DECLARATION_PATTERN), 0),
    }
    passage_map = F.map_from_arrays(
        F.lit(list(passages_by_kind)),
        F.array(*map(F.array_distinct, passages_by_kind.values())),
    )
    passage_lists = notices.select(
        "notice_key",
        F.length("notice").alias("chars"),
        F.explode(passage_map).alias("kind", "texts"),
    )
    passages = passage_lists.select(
        "notice_key", "chars", "kind", F.explode("texts").alias("notice")
    )

    def find_candidate_licenses(normalized_text: Column) -> Column:
        def is_candidate(license_id: str) -> Column:
            name_matches = (
                normalized_text.contains(_normalize_license_name(F.lit(name)))
                for name in names.get(license_id, ())
            )
            return reduce(or_, name_matches, F.lit(license_id not in names))

        return F.array_compact(
            F.array(
                *(
                    F.when(is_candidate(license_id), license_id)
                    for license_id in license_ids
                )
            )
        )

    # Wrap the expression in a generator so that Spark does not recompute it for the filter.
    with_names = passages.withColumn(
        "named",
        F.explode_outer(
            F.transform(
                F.array(_normalize_license_name(F.col("notice"))),
                find_candidate_licenses,
            )
        ),
    )
    candidates = with_names.filter("size(named) > 0 OR kind = 'declaration'")
    return candidates.withColumn("passage", F.unhex(F.sha2("notice", 256)))


def _match_passages(
    passages: DataFrame, postings: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each distinct passage's best candidate license meeting `min_similarity`, with its `shared` term count."""
    distinct_passages = (
        passages.filter("size(named) > 0")
        .select("passage", "notice", "named")
        .distinct()
    )
    # Repartition before exploding to avoid shuffling the much larger term table. A fixed count prevents AQE coalescing.
    repartitioned = distinct_passages.repartition(
        get_shuffle_partitions(passages.sparkSession), "passage"
    )
    passage_cols = ["passage", "named", "grants"]
    terms = _compute_term_frequencies(
        repartitioned.withColumn(
            "grants", F.expr(_contains_any_sql("notice", _GRANT_WORDS))
        ),
        passage_cols,
    )
    # Both broadcasts are bounded by the in-memory template list. Out-of-vocabulary terms get the maximum IDF.
    corpus_sizes = dict(postings.select("whole", "templates").distinct().collect())
    corpus_size_map = F.map_from_arrays(
        F.lit([False, True]),
        F.lit([corpus_sizes.get(False, 1), corpus_sizes.get(True, 1)]),
    )
    vectors = (
        terms.select("*", F.explode(corpus_size_map).alias("whole", "templates"))
        .join(
            F.broadcast(postings.select("whole", "term", "idf")),
            ["whole", "term"],
            "left",
        )
        .selectExpr(
            *passage_cols,
            "whole",
            "term",
            "tf * coalesce(idf, 1 + ln(templates)) AS own_weight",
        )
        .withColumn(
            "own_length",
            F.expr(
                "sqrt(sum(own_weight * own_weight) OVER (PARTITION BY passage, whole))"
            ),
        )
    )
    similarities = (
        vectors.join(F.broadcast(postings), ["whole", "term"])
        .select(*passage_cols, "own_weight", "own_length", F.inline("postings"))
        .filter("array_contains(named, license)")
        .groupBy("passage", "license", "template")
        .agg(
            F.expr("round(sum(own_weight * weight / own_length), 6) AS similarity"),
            F.expr("any(grants) OR any(phrase) AND any(rarest) AS meant"),
            F.count("*").alias("shared"),
        )
        .filter(F.col("meant") & (F.col("similarity") >= min_similarity))
    )
    best_matches = similarities.groupBy("passage").agg(
        F.expr("min(struct(-similarity, license, similarity, shared)) AS best")
    )
    return best_matches.select(
        "passage", "best.license", "best.similarity", "best.shared"
    )


def _select_best_matches(
    passages: DataFrame, postings: DataFrame, min_similarity: float
) -> DataFrame:
    """Select each matched notice's top license and `other_licenses`, for both values of `in_license_file`."""
    keys = ["notice_key", "in_license_file"]
    is_quotation_sql = f"shared >= {_MIN_QUOTATION_TERMS}"
    is_strong_match_sql = f"nvl(similarity, 1) >= {_NEAR_VERBATIM_THRESHOLD} AND ({is_quotation_sql} OR chars <= {_FULL_TEXT_CHARS})"
    candidates = (
        attach(
            passages,
            _match_passages(passages, postings, min_similarity),
            ["passage"],
            "left",
        )
        .filter("license IS NOT NULL OR kind = 'declaration'")
        .withColumn("in_license_file", F.explode(F.lit([False, True])))
        .filter(f"NOT in_license_file OR kind = 'entire' OR {is_strong_match_sql}")
        .groupBy(*keys, F.coalesce("license", F.lit(UNKNOWN)).alias("license"))
        .agg(
            F.expr(f"any(kind = 'declaration' OR {is_quotation_sql}) AS is_grant"),
            F.expr(f"max(nvl(shared, size({_terms_sql('notice')}))) AS length"),
            F.max("similarity").alias("similarity"),
        )
    )
    sort_key_sql = f"struct(license = '{ALL_RIGHTS_RESERVED}', NOT is_grant, -length, -similarity, license, similarity)"
    ranked = candidates.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list({sort_key_sql})) AS ranked")
    )
    other_licenses_sql = f"array_except(ranked.license, array(ranked[0].license, '{UNKNOWN}')) AS other_licenses"
    return ranked.selectExpr(
        *keys,
        "ranked[0].license AS license",
        "ranked[0].similarity AS similarity",
        other_licenses_sql,
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve each folder's license from its nearest ancestor (including itself) that has a license file."""
    license_struct_sql = "struct(license, similarity, 'inherited' AS basis, path AS license_path) AS terms"
    folder_licenses = (
        files.filter("basis = 'license_file'")
        .groupBy("repo", F.col("folder").alias("ancestor"))
        .agg(
            F.expr(
                f"min(struct(-coalesce(similarity, 0), {license_struct_sql})).terms AS inherited"
            )
        )
    )
    prefixes_sql = (
        "transform(sequence(0, size(split(folder, '/')) - 1), "
        "depth -> if(depth = 0, '', substring_index(folder, '/', depth) || '/'))"
    )
    ancestors = (
        files.select("repo", "folder")
        .distinct()
        .selectExpr("*", f"explode({prefixes_sql}) AS ancestor")
    )
    ancestor_licenses = attach(ancestors, folder_licenses, ["repo", "ancestor"])
    return ancestor_licenses.groupBy("repo", "folder").agg(
        F.expr("max_by(inherited, length(ancestor)) AS inherited")
    )
