"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Texts are normalized to templates: lowercase words without punctuation, with one typed placeholder (slot) per number,
name or unit, regardless of its word count. All sliding windows of a template are hashed and joined to the benchmark's.
Windows that match an item at the same offset form an alignment, which counts only if it fills the item's slots
consistently: where the item repeats a value, the document must repeat its own. Windows of plain lowercase tokens are
joined too, so verbatim passages are detected regardless of their context or number of slots.

Many items and documents may share a stem such as "which of the following is true". An item's most frequent windows are
therefore excluded from candidate generation, as long as they cover too few tokens to match on their own. They are added
back for the candidate pairs generated by the remaining *key* windows. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.llm.columns import find_all, let
from geoterms.operators.joins import lookup_join
from geoterms.session import materialize

NUMBER, NAME, UNIT = SLOTS = "<number>", "<name>", "<unit>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time and currency: symbols, forms matched as is, and words pluralized with "s".
UNIT_SIGNS = "$€£¥%°"
UNIT_SHORT_FORMS = "mm cm m km ft foot feet inch inches mph mg g kg oz lb lbs ml l percent yen usd eur".split()
UNIT_WORDS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre milligram gram kilogram
    ton tonne ounce pound milliliter liter millilitre litre cup pint quart gallon second minute hour day week month
    year cent dollar euro rupee peso degree
""".split()

_FORM_COLUMNS = ["form", "masked", "width", "needed"]
_UNITS = [
    *UNIT_SIGNS,
    *UNIT_SHORT_FORMS,
    *UNIT_WORDS,
    *(f"{word}s" for word in UNIT_WORDS),
]
# Kana and Han are written without spaces, so each character is a token.
_CJK_RANGE = r"\x{3040}-\x{9FFF}"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGE}]]"
_DIGITS = "[0-9]+(?:[.,][0-9]+){0,8}"
_TOKEN = f"{_LETTER}+|{_DIGITS}|[{UNIT_SIGNS}{_CJK_RANGE}]"
# A prefix check rejects most words without trying the full alternation.
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted({word[pos] for word in NUMBER_WORDS}))}]" for pos in range(3)
)
_NUMBER_WORD = (
    rf"(?i:(?={_NUMBER_WORD_PREFIX})(?:{'|'.join(NUMBER_WORDS)}))(?!{_LETTER})"
)
_NUMBER_PHRASE = (
    rf"{_DIGITS}(?: (?i:hundred|thousand|million|billion|dozen)\b){{1,3}}"
    rf"|{_NUMBER_WORD}(?:(?:[ -]|(?<=(?i:hundred|thousand|illion)) (?i:and) ){_NUMBER_WORD}){{1,24}}"
)
_CAPITALISED = rf"\p{{Lu}}\p{{Ll}}{_LETTER}*+"
# Up to four consecutive capitalised words form one name. A word followed by four more is treated as part of a title,
# and keeps its trailing space as a marker.
_PHRASE = rf"{_NUMBER_PHRASE}|{_CAPITALISED}(?: (?=(?:{_CAPITALISED} ){{3}}\p{{Lu}})|(?:[ -]{_CAPITALISED}){{0,3}})"


def tokens(text: Column) -> Column:
    """Tokenize text into lowercase words, numbers and unit symbols."""
    return _normalize_tokens(find_all(text, _TOKEN))


def extract_phrases(text: Column) -> Column:
    """Tokenize like :func:`tokens`, but preserve case and keep multi-word numbers and names as single tokens."""
    return find_all(text, f"{_PHRASE}|{_TOKEN}")


def template(phrases: Column) -> Column:
    """Map each phrase from :func:`extract_phrases` to a lowercase word or a typed placeholder."""
    name_pattern = rf"\p{{Lu}}(?<![^\t].)(?<!(?={_NUMBER_WORD}).)\p{{Ll}}[^\t]*+(?<! )"
    words = _lowercase_and_split(
        F.regexp_replace(F.array_join(phrases, "\t"), name_pattern, NAME)
    )

    def mask_word(word: Column) -> Column:
        # Names are already masked, so any remaining multi-word phrase is a number.
        is_number = (
            word.between("0", ":")
            | word.isin(NUMBER_WORDS)
            | word.contains(" ")
            | word.contains("-")
        )
        return F.when(is_number, NUMBER).when(word.isin(_UNITS), UNIT).otherwise(word)

    return F.transform(words, mask_word)


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Add ``contaminated``, ``item_ids`` and ``reparameterised`` to each row, based only on its full ``text``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A document matches an item if consistent alignments cover
    at least ``min_tokens`` of the item's tokens, or all of a shorter item. An alignment is consistent if the fraction
    of its slots without a conflicting substitution is at least ``min_consistency``, and at least half a window of its
    tokens is unchanged. An item shorter than half a window matches only a whole text or line with exactly the same
    tokens or, if it has no tokens, the same non-whitespace characters. ``reparameterised`` is true if some item was
    found only with substituted values.

    Null and blank texts on either side never match, and long texts are not truncated. Duplicate rows get identical
    results, and duplicate items count once. An item with a null id appears as a null in ``item_ids``. An empty
    benchmark flags no rows, and empty input yields empty output. Existing columns with the output names are replaced.
    """
    if window < 2:
        raise ValueError("a window needs at least two tokens")
    text = F.col("text").cast("string")
    text_key = F.xxhash64(text).alias("text_key")
    texts = documents.select(text_key, text.alias("text"))
    items = benchmark.select("item_id", text.alias("text")).filter(text.rlike(r"\S"))
    is_short = F.size(tokens(text)) < max(window // 2, 2)
    forms = materialize(_build_item_forms(items.filter(~is_short), window, min_tokens))
    alignments = materialize(_find_alignments(texts, forms, window))

    masked_text_keys = alignments.filter("masked").select("text_key").distinct()
    candidates = lookup_join(
        texts, masked_text_keys, "text_key", "left_semi"
    ).distinct()
    candidates = candidates.select(
        "text_key", _normalize_tokens(extract_phrases(text)).alias("found")
    )
    scored_alignments = _check_slot_consistency(
        lookup_join(alignments.drop("masked"), forms, "form").join(
            candidates, "text_key", "left"
        )
    )
    is_consistent = F.col("slots") - F.col("conflicts") >= min_consistency * F.col(
        "slots"
    )
    matches = (
        scored_alignments.filter(
            is_consistent & (F.size("covered") - F.col("changed") >= window // 2)
        )
        .select(
            "text_key",
            "form",
            "item_id",
            "reach",
            "changed",
            F.explode_outer("covered").alias("place"),
        )
        .groupBy("text_key", "form", "item_id", "reach", "place")
        .agg(F.min("changed").alias("changed"))
        .groupBy("text_key", "form", "item_id", "reach")
        .agg(F.count("*").alias("tokens"), (F.max("changed") > 0).alias("changed"))
        .filter(F.col("tokens") >= F.least("reach", F.lit(min_tokens)))
        .select(
            "text_key",
            "item_id",
            (F.col("tokens") / F.col("reach")).alias("share"),
            "changed",
        )
        .union(
            _match_whole_lines(texts, items.filter(is_short)).select(
                "text_key", "item_id", F.lit(1.0), F.lit(False)
            )
        )
        .groupBy("text_key", "item_id")
        .agg(F.min_by("changed", F.struct(-F.col("share"), "changed")).alias("changed"))
        .groupBy("text_key")
        .agg(
            F.array_sort(F.collect_list(F.struct("item_id"))).alias("items"),
            F.max("changed").alias("changed"),
        )
    )
    keyed_documents = documents.drop(
        "contaminated", "item_ids", "reparameterised"
    ).select(F.struct("*").alias("row"), text_key)
    return lookup_join(
        keyed_documents, materialize(matches), "text_key", "left"
    ).select(
        "row.*",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items.item_id", F.array()).alias("item_ids"),
        F.coalesce("changed", F.lit(False)).alias("reparameterised"),
    )


def _lowercase_and_split(joined_tokens: Column) -> Column:
    return F.split(F.lower(F.replace(joined_tokens, F.lit(" \t"), F.lit("\t"))), "\t")


def _normalize_tokens(raw_tokens: Column) -> Column:
    return _lowercase_and_split(F.array_join(raw_tokens, "\t"))


def _match_whole_lines(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``text_key`` and ``item_id`` where a whole text or one of its lines equals an item after normalization."""

    def hash_line(line: Column) -> Column:
        normalized = F.nullif(F.array_join(tokens(F.upper(line)), " "), F.lit(""))
        return F.xxhash64(
            F.coalesce(normalized, F.regexp_replace(line, r"\s", ""))
        ).alias("wording")

    item_hashes = materialize(
        items.select("item_id", hash_line(F.col("text"))).distinct()
    )
    texts = texts.limit(0) if item_hashes.isEmpty() else texts
    lines = texts.select(
        "text_key",
        F.explode(F.array_append(F.split("text", r"\R"), F.col("text"))).alias("line"),
    )
    return lookup_join(
        lines.select("text_key", hash_line(F.col("line"))), item_hashes, "wording"
    )


def _build_item_forms(items: DataFrame, window: int, min_tokens: int) -> DataFrame:
    """Build each item's templates, with window ``starts``, token coverage (``reach``) and match threshold (``needed``).

    ``masked`` templates are built from the original, lowercased and uppercased text; in the last two, names are treated
    as ordinary words. Uppercasing also expands some letters, such as ß to SS. A window that is mostly slots would
    match any numeric table, so it is used only if the item has no better one. Unmasked templates are literal, so all
    their windows are used.
    """

    def make_form(masked: bool, values: Column, words: Column) -> Column:
        return F.struct(
            F.lit(masked).alias("masked"),
            values.alias("values"),
            words.alias("template"),
        )

    case_variant = F.col("spelling")
    form_structs = make_form(
        True,
        _normalize_tokens(extract_phrases(case_variant)),
        template(extract_phrases(case_variant)),
    ), make_form(False, *[tokens(case_variant)] * 2)
    forms = (
        items.select(
            "item_id",
            F.explode(F.array("text", F.lower("text"), F.upper("text"))).alias(
                "spelling"
            ),
        )
        .select("item_id", F.inline(F.array(*form_structs)))
        .filter(F.size("template") >= window // 2)
        .distinct()
    )
    width = F.least(F.size("template"), F.lit(window))
    all_starts = F.sequence(F.lit(0), F.size("template") - width)

    def count_literals(start: Column) -> Column:
        return F.size(
            F.filter(
                F.slice("template", start + 1, width), lambda token: ~token.isin(*SLOTS)
            )
        )

    min_literals = F.least(
        F.array_max(F.transform(all_starts, count_literals)), F.lit(window // 2)
    )
    starts = let(
        min_literals,
        lambda threshold: F.filter(
            all_starts, lambda start: count_literals(start) >= threshold
        ),
    )
    form_key = F.xxhash64("item_id", "masked", "values", "template")
    forms = forms.withColumns({"form": form_key, "width": width, "starts": starts})
    coverage = F.size(_covered_positions("starts"))
    return forms.withColumns(
        {"reach": coverage, "needed": F.least(coverage, F.lit(min_tokens))}
    )


def _covered_positions(starts: Column | str) -> Column:
    return F.array_distinct(
        F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + F.col("width") - 1)
            )
        )
    )


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _window_hash(masked: Column, hashes_col: str, start_col: str, width: int) -> Column:
    return F.xxhash64(
        masked,
        F.lit(width),
        *(F.get(hashes_col, F.col(start_col) + offset) for offset in range(width)),
    )


def _build_item_windows(forms: DataFrame, widths: list[int]) -> DataFrame:
    """Index ``window`` hashes by ``form`` and ``start``, with an ``is_key`` flag. Every match includes a key window."""
    hash_exprs = (
        F.when(F.col("width") == n, _window_hash(F.col("masked"), "hashes", "start", n))
        for n in widths
    )
    windows = forms.withColumn("hashes", _word_hashes(F.col("template"))).withColumn(
        "start", F.explode("starts")
    )
    windows = materialize(
        windows.select(*_FORM_COLUMNS, "start", F.coalesce(*hash_exprs).alias("window"))
    )
    duplicate_counts = windows.groupBy("window").count().filter(F.col("count") > 1)
    windows_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "start", "window")), asc=False
    ).alias("windows")
    form_windows = (
        lookup_join(windows, duplicate_counts, "window", "left")
        .groupBy(*_FORM_COLUMNS)
        .agg(windows_by_frequency)
    )

    def is_below_min_coverage(count: Column) -> Column:
        return F.size(_covered_positions(F.slice("windows.start", 1, count))) < F.col(
            "needed"
        )

    non_key_count = F.size(
        F.filter(F.sequence(F.lit(1), F.col("needed")), is_below_min_coverage)
    ).alias("passed_over")
    ranked_windows = form_windows.select(
        *_FORM_COLUMNS, "windows", non_key_count
    ).select(*_FORM_COLUMNS, "passed_over", F.posexplode("windows"))
    return ranked_windows.select(
        *_FORM_COLUMNS,
        "col.start",
        "col.window",
        (F.col("pos") >= F.col("passed_over")).alias("is_key"),
    )


def _find_alignments(texts: DataFrame, forms: DataFrame, window: int) -> DataFrame:
    """Collect the start positions of matched item windows into ``met``, per text, item form and ``offset``."""
    widths = [width for (width,) in forms.select("width").distinct().collect()] or [
        window
    ]
    index = materialize(_build_item_windows(forms, widths))
    text = F.col("text")
    hashes = {
        "plain": _word_hashes(tokens(text)),
        "typed": _word_hashes(template(extract_phrases(text))),
    }
    window_hashes = (
        _window_hash(F.lit(name == "typed"), name, "place", width)
        for name in hashes
        for width in widths
    )
    # An outer generator keeps Spark from adding a filter that would tokenize each text a second time.
    windows = (
        texts.select(
            "text_key", *(column.alias(name) for name, column in hashes.items())
        )
        .select(
            "text_key", *hashes, F.posexplode_outer("plain").alias("place", "first")
        )
        .select(
            "text_key",
            "place",
            F.explode_outer(F.array(*window_hashes)).alias("window"),
        )
    )
    hits = materialize(
        lookup_join(windows, index.select("window").distinct(), "window", "left_semi")
    )
    candidate_windows = lookup_join(
        _find_candidates(hits, index), index.select("form", "start", "window"), "form"
    )
    aligned_windows = candidate_windows.join(hits, ["text_key", "window"]).withColumn(
        "offset", F.col("place") - F.col("start")
    )
    return aligned_windows.groupBy("text_key", "form", "masked", "offset").agg(
        F.collect_set("start").alias("met")
    )


def _find_candidates(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Return the (text, form) pairs whose shared windows meet the form's coverage threshold, ignoring offsets.

    Texts with the same set of benchmark windows share a signature (``kind``), which is joined to the forms only once.
    """
    distinct_hits = hits.select("text_key", "window").distinct()
    signatures = materialize(
        distinct_hits.groupBy("text_key").agg(F.bit_xor("window").alias("kind"))
    )
    windows = materialize(
        distinct_hits.join(signatures, "text_key").select("kind", "window").distinct()
    )
    pairs = (
        lookup_join(windows, index.filter("is_key"), "window")
        .select("kind", "form")
        .distinct()
    )
    shared_windows = lookup_join(pairs, index, "form").join(windows, ["kind", "window"])
    matched_starts = shared_windows.groupBy("kind", *_FORM_COLUMNS).agg(
        F.collect_set("start").alias("met")
    )
    candidates = matched_starts.filter(
        F.size(_covered_positions("met")) >= F.col("needed")
    ).select("kind", "form", "masked")
    return lookup_join(signatures, materialize(candidates), "kind")


def _check_slot_consistency(alignments: DataFrame) -> DataFrame:
    """Count each alignment's ``slots``, ``changed`` slots and ``conflicts`` (extra substitutions for one value)."""
    slot_positions = F.filter(
        "covered", lambda pos: F.col("template")[pos].isin(*SLOTS)
    )

    def bind_slot(pos: Column) -> Column:
        return F.struct(
            F.col("values")[pos].alias("old"),
            F.get("found", pos + F.col("offset")).alias("new"),
        )

    with_bindings = alignments.withColumn(
        "covered", _covered_positions("met")
    ).withColumn("bindings", F.transform(slot_positions, bind_slot))
    return with_bindings.withColumns(
        {
            "slots": F.size("bindings"),
            "changed": F.size(
                F.filter("bindings", lambda binding: binding["old"] != binding["new"])
            ),
            "conflicts": F.size(F.array_distinct("bindings"))
            - F.size(F.array_distinct("bindings.old")),
        }
    )
