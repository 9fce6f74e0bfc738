"""PII detection by bootstrapped contextual extraction (after Brin, 1998, and Agichtein and Gravano, 2000).

A *mention* is a token that looks like an identifier, its lowercased text is an *instance*, and
the surrounding words form its *patterns*, such as ``reach me _``. A *filler* is any token in a
pattern's ``_`` slot. Instances matched by the rules in `pii_rules` are the seeds. Confidence is
then propagated iteratively over the bipartite graph of patterns and instances:

- A pattern's confidence is the total confidence of its instances, divided by its number of distinct
  fillers in the corpus. Generic patterns like ``of the _`` score near zero, and duplicate texts have no effect.
- An instance's confidence is the highest confidence among its accepted patterns.

Patterns are learned from mentions: tokens of five or more characters with a digit, ``@`` or ``_``.
An accepted pattern then applies to tokens of any format and length. Each of its fillers is labelled
as PII of kind ``identifier``, unless it is a common word in the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_compact,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    nvl2,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tarnview.llm.expressions import (
    contains_any_char,
    let,
    find_match_ends,
    find_matches,
    replace_spans,
    text_or_empty,
    with_struct_fields,
)
from tarnview.llm.pii_rules import rule_spans, span
from tarnview.llm.staging import ROW_ID, StagedData, discard, filter_by_keys, stage
from tarnview.operators.skew import fits_broadcast, estimate_row_bytes, salted_join

IDENTIFIER = "identifier"

# Java's regex engine checks listed characters with one table lookup but tests ranges sequentially.
# Greedy quantifiers are the fastest way to repeat a character class.
_ALPHABET = ascii_letters + r"%\x{C0}-\x{1FFF}"
_LETTERS = f"{_ALPHABET}+"
_IDENTIFIER_CHARS = f"{digits}@_"
_TOKEN_CHAR = f"[{_LETTERS}{_IDENTIFIER_CHARS}]"
_TOKEN_TAIL = f"{_TOKEN_CHAR}*(?:[./-]{_TOKEN_CHAR}+)*+"
_COMPOUND_PATTERN = f"{_TOKEN_CHAR}{_TOKEN_TAIL}"
_SPACED_NUMBER_PATTERN = (
    f"[+(]?[0-9](?:[ ().-]{{0,2}}[0-9]){{5,40}}+(?![./-]?{_TOKEN_CHAR})"
)
# Most tokens start with a character that cannot start a number, so try that alternative first.
_TOKEN_PATTERN = (
    f"[{_ALPHABET}]{_TOKEN_TAIL}|{_SPACED_NUMBER_PATTERN}|{_COMPOUND_PATTERN}"
)
_NON_WORD_LOOKAHEAD = f"(?=[{_LETTERS}]*+(?:[./-][{_LETTERS}]++)*+[./-]?[0-9@_])"
_MENTION_PATTERN = f"(?<!{_TOKEN_CHAR})(?<!{_TOKEN_CHAR}[./-])(?:{_SPACED_NUMBER_PATTERN}|{_NON_WORD_LOOKAHEAD}{_COMPOUND_PATTERN})"

_MIN_MENTION_LENGTH = 5
_CONTEXT_CHARS = 100
_CONFIDENCE_TYPE = "decimal(12, 6)"
_WILDCARD_PATTERN = "_"
_LEAD_BUCKETS = 1 << 18


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern acceptance thresholds and the iteration limit for confidence propagation.

    Attributes:
        min_support: Minimum number of seeds or discovered instances required to accept a pattern.
        common_share: Minimum fraction of all tokens for a word to count as common. It must also occur at
            least ``min_support`` times. Occurrences in the slots of accepted patterns are excluded, and
            tokens containing a digit, ``@`` or ``_`` are not considered words.
    """

    min_confidence: float = 0.6
    min_support: int = 3
    iterations: int = 4
    common_share: float = 1e-6


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a ``spans`` array of ``kind``, ``start`` and ``end``: rule matches first, then discovered spans.

    Null or empty texts have no spans, and long texts are searched in full. Duplicate rows get identical
    spans, while different texts with the same id (including null) each get their own. An existing
    ``spans`` column is overwritten, and empty input produces empty output.
    """
    df, spans = _with_discovered_spans(docs, config)
    return with_struct_fields(df, struct(spans.alias("spans"))).drop(ROW_ID)


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each `find_personal_data` span with a placeholder such as ``[EMAIL]``. Null texts stay null."""
    df, spans = _with_discovered_spans(docs, config)
    redacted = let(spans, lambda found: replace_spans(col("text"), found, _placeholder))
    return (
        with_struct_fields(df, struct(redacted.alias(ROW_ID)))
        .withColumn("text", col(ROW_ID))
        .drop(ROW_ID)
    )


def learn_patterns(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the accepted patterns as ``pattern`` and ``confidence`` columns."""
    return _bootstrap_patterns(docs, _extract_mentions(docs), config).rows


def _placeholder(found: Column) -> Column:
    return format_string("[%s]", upper(found.kind))


def _document_key() -> Column:
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("text"))


def _with_discovered_spans(
    docs: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, Column]:
    """Return ``docs``, with a `ROW_ID` helper column if needed, and an expression for all spans in a row."""
    mentions = _extract_mentions(docs)
    accepted = _bootstrap_patterns(docs, mentions, config)
    if not accepted.count:
        discard(mentions, accepted)
        return docs, rule_spans(text_or_empty())
    non_seeds = mentions.rows.filter(~col("is_seed")).withColumn(
        "pattern", explode("patterns")
    )
    matched = salted_join(
        non_seeds, accepted.rows, ["pattern"], row_count=3 * mentions.count
    )
    mention_spans = matched.select(
        "document", span(IDENTIFIER, col("start"), col("end")).alias("span")
    )
    fillers = _find_uncommon_fillers(docs, accepted, config)
    detections = mention_spans.unionByName(fillers.rows, allowMissingColumns=True)
    agg_exprs = collect_set("span").alias("spans"), sort_array(
        collect_set("token")
    ).alias("tokens")
    by_document = (
        detections.groupBy("document").agg(*agg_exprs).select(struct("*").alias(ROW_ID))
    )
    discovered = stage(by_document, size=F.sum(estimate_row_bytes(by_document.schema)))
    discard(mentions, accepted, fillers)
    if not discovered.count:
        return docs, rule_spans(text_or_empty())
    # Avoid a sort-merge join, which would sort the texts and rehash two of them on every comparison.
    join_hint = (
        "broadcast"
        if fits_broadcast(docs.sparkSession, discovered.measured["size"])
        else "shuffle_hash"
    )
    joined = docs.join(
        discovered.rows.hint(join_hint), _document_key() == col(ROW_ID).document, "left"
    )
    return joined, concat(
        rule_spans(text_or_empty()), coalesce(_identifier_spans(col(ROW_ID)), array())
    )


def _identifier_spans(discovered: Column) -> Column:
    """Merge a text's ``spans`` with the spans of its sorted ``tokens``, then sort and deduplicate them."""

    def deduplicate_sorted(sorted_spans: Column) -> Column:
        # Compare adjacent elements only; array_distinct is quadratic for structs.
        return F.filter(
            sorted_spans, lambda x, i: ~x.eqNullSafe(get(sorted_spans, i - 1))
        )

    ends = find_match_ends(text_or_empty(), _TOKEN_PATTERN, discovered.tokens.position)
    token_spans = zip_with(
        discovered.tokens,
        ends,
        lambda token, end: span(IDENTIFIER, end - token.length, end),
    )
    extra_spans = when(size(discovered.tokens) > 0, token_spans)
    return let(
        sort_array(concat(discovered.spans, coalesce(extra_spans, array()))),
        deduplicate_sorted,
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _context_patterns(second_last: Column, last: Column, following: Column) -> Column:
    """Build the patterns for a slot between these words. A pattern is null if it needs a missing word."""
    base_pattern = concat(last, lit(" _"))
    return array(
        base_pattern,
        concat(second_last, lit(" "), base_pattern),
        concat(base_pattern, lit(" "), following),
    )


def _extract_token_contexts(tokenized: DataFrame, *kept: str) -> DataFrame:
    """Explode ``tokens`` into one row per ``filler``, with its ``position``, neighbours and the ``kept`` columns."""
    tokens = col("tokens")
    contexts = arrays_zip(
        concat(lit([None, None]), tokens).alias("second_last"),
        concat(lit([None]), tokens).alias("last"),
        tokens.alias("filler"),
        F.slice(tokens, 2, size(tokens)).alias("following"),
    )
    return tokenized.select(
        *kept, posexplode(contexts).alias("position", "gap")
    ).select(*kept, "position", "gap.*")


def _extract_mentions(docs: DataFrame) -> StagedData:
    # Compute the key before exploding; otherwise the text is copied and rehashed for every mention.
    candidate_docs = docs.filter(
        contains_any_char(col("text"), _IDENTIFIER_CHARS)
    ).select(_document_key().alias("document"), "text")
    matches = candidate_docs.select(
        "document", inline(find_matches(col("text"), _MENTION_PATTERN, _CONTEXT_CHARS))
    )
    before = _tokenize(lower("before"))
    after = _tokenize(lower("after"))
    patterns = _context_patterns(
        try_element_at(before, lit(-2)), try_element_at(before, lit(-1)), get(after, 0)
    )
    return stage(
        matches.filter(length("value") >= _MIN_MENTION_LENGTH).select(
            "document",
            "start",
            "end",
            # Write only a hash of the PII value to the scratch folder.
            xxhash64(lower("value")).alias("instance"),
            (size(rule_spans(col("value"))) > 0).alias("is_seed"),
            array_compact(patterns).alias("patterns"),
        )
    )


def _match_context_patterns(docs: DataFrame, accepted: StagedData) -> DataFrame:
    """Return one row per token and matching accepted ``pattern``, plus one per token for `_WILDCARD_PATTERN`."""

    def hash_bucket(word: Column) -> Column:
        return pmod(xxhash64(word), _LEAD_BUCKETS)

    contexts = _extract_token_contexts(
        docs.select(
            _document_key().alias("document"),
            _tokenize(text_or_empty()).alias("tokens"),
        ),
        "document",
    )
    # Every pattern includes the word before its slot, so only build patterns for tokens that follow such a word.
    lead_words = accepted.rows.select(
        explode(regexp_extract_all("pattern", lit("[^ ]++(?= _)"), 0)).alias("word")
    )
    buckets = broadcast(
        lead_words.select(hash_bucket(col("word")).alias("lead")).distinct()
    )
    joined = contexts.join(
        buckets,
        hash_bucket(substring_index(lower("last"), " ", -1)) == col("lead"),
        "left",
    )
    patterns = array_append(
        _context_patterns(*map(lower, ("second_last", "last", "following"))),
        _WILDCARD_PATTERN,
    )
    candidates = joined.withColumn(
        "pattern", explode(nvl2("lead", patterns, lit([_WILDCARD_PATTERN])))
    )
    target_patterns = accepted.rows.select(
        explode(array("pattern", lit(_WILDCARD_PATTERN))).alias("pattern")
    )
    matched = filter_by_keys(
        candidates, xxhash64("pattern"), target_patterns.select(xxhash64("pattern"))
    )
    return matched.filter(col("filler").isNotNull())


def _compute_counts_and_fillers(docs: DataFrame, accepted: StagedData) -> StagedData:
    """In one pass, count ``uses`` per ``instance`` and find accepted patterns' fillers (rows with null ``uses``)."""
    slot = when(
        col("pattern") != _WILDCARD_PATTERN, struct("document", "position", "filler")
    ).alias("gap")
    counts = (
        _match_context_patterns(docs, accepted)
        .groupBy(xxhash64(lower("filler")).alias("instance"), slot)
        .count()
    )
    value = col("gap.filler")
    is_word = ~value.rlike("[0-9@_]")
    annotated = counts.select(
        "instance",
        when(value.isNull(), col("count")).alias("uses"),
        "gap.document",
        struct("gap.position", length(value).alias("length")).alias("token"),
        is_word.alias("is_word"),
        when(~is_word, size(rule_spans(value)) > 0).otherwise(False).alias("is_seed"),
    )
    return stage(
        annotated, tokens=coalesce(F.sum("uses"), lit(0)), fillers=count("document")
    )


def _find_uncommon_fillers(
    docs: DataFrame, accepted: StagedData, config: BootstrapConfig
) -> StagedData:
    """Return ``document`` and ``token`` for each filler of an accepted pattern, excluding seeds and common words."""
    counts = _compute_counts_and_fillers(docs, accepted)
    fillers = counts.rows.filter(col("uses").isNull()).drop("uses")
    is_common = col("uses") >= max(
        config.min_support, config.common_share * counts.measured["tokens"]
    )
    corpus_counts = counts.rows.filter(is_common).select("instance", "uses")
    slot_deductions = fillers.filter("is_word").select(
        "instance", lit(-1).alias("uses")
    )
    common_words = (
        corpus_counts.union(slot_deductions)
        .groupBy("instance")
        .agg(F.sum("uses").alias("uses"))
        .filter(is_common)
    )
    non_seeds = fillers.filter(~col("is_seed"))
    joined = salted_join(
        non_seeds,
        common_words,
        ["instance"],
        "left",
        row_count=counts.measured["fillers"],
    )
    uncommon = stage(joined.filter(col("uses").isNull()).select("document", "token"))
    discard(counts)
    return uncommon


def _bootstrap_patterns(
    docs: DataFrame, mentions: StagedData, config: BootstrapConfig
) -> StagedData:
    edges = _build_pattern_graph(docs, mentions, config)
    seed_confidence = when(col("is_seed"), lit(1).cast(_CONFIDENCE_TYPE))
    accepted = _score_patterns(
        edges.rows.withColumn("confidence", seed_confidence), config
    )
    previous_count = 0
    for _ in range(config.iterations - 1):
        if accepted.count == previous_count:
            break
        accepted_edges = salted_join(
            edges.rows, accepted.rows, ["pattern"], row_count=edges.count
        )
        instances = accepted_edges.groupBy("instance").agg(
            F.max("confidence").alias("confidence")
        )
        scored_edges = salted_join(
            edges.rows, instances, ["instance"], "left", row_count=edges.count
        )
        previous = accepted
        previous_count = accepted.count
        accepted = _score_patterns(
            scored_edges.withColumn(
                "confidence", coalesce(seed_confidence, "confidence")
            ),
            config,
        )
        discard(previous)
    discard(edges)
    return accepted


def _score_patterns(edges: DataFrame, config: BootstrapConfig) -> StagedData:
    # Smooth by adding one to the denominator, so that rare patterns cannot reach full confidence.
    confidence = F.sum("confidence") / (greatest(F.max("fillers"), count("*")) + 1)
    scored = edges.groupBy("pattern").agg(
        confidence.cast(_CONFIDENCE_TYPE).alias("confidence"),
        count("confidence").alias("support"),
    )
    is_accepted = (col("confidence") >= config.min_confidence) & (
        col("support") >= config.min_support
    )
    return stage(scored.filter(is_accepted).drop("support"))


def _build_pattern_graph(
    docs: DataFrame, mentions: StagedData, config: BootstrapConfig
) -> StagedData:
    """Build distinct pattern-instance edges, with a ``fillers`` count, for patterns that meet ``min_support``.

    Distinct fillers are counted over all documents with HyperLogLog sketches, which are nearly exact
    at low cardinality and use constant memory per pattern, however frequent it is.
    """
    edges = mentions.rows.select(
        explode("patterns").alias("pattern"), "instance", "is_seed"
    ).distinct()
    edges = stage(edges.withColumn("key", xxhash64("pattern")))
    supported_keys = (
        edges.rows.groupBy("key")
        .count()
        .filter(col("count") >= config.min_support)
        .select("key")
    )

    contexts = _extract_token_contexts(
        docs.select(_tokenize(lower(text_or_empty())).alias("tokens"))
    )
    candidates = contexts.select(
        explode(_context_patterns(col("second_last"), col("last"), col("following"))),
        "filler",
    )
    matched = filter_by_keys(
        candidates.select(xxhash64("col").alias("key"), "filler"),
        col("key"),
        supported_keys,
    )
    filler_counts = matched.groupBy("key").agg(
        approx_count_distinct("filler").alias("fillers")
    )
    graph = stage(
        salted_join(edges.rows, filler_counts, ["key"], row_count=edges.count).drop(
            "key"
        )
    )
    discard(edges)
    return graph
