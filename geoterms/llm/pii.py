"""Pseudonyms for personal data that keep its format.

Every format is looked for on its own, and its candidates are validated. Only then are overlaps settled, so a value is
never hidden by a longer match that turns out to be nothing. Each value that remains is read as digits, permuted under
a key, and written back with the same punctuation and with its check digits made right again.

Equal values get equal pseudonyms in every document, whatever their punctuation and their surroundings, and different
values of one kind never collide. No table of values is kept and nothing is shuffled. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.llm.columns import let, array_scan
from geoterms.llm.feistel import FeistelCipher
from geoterms.llm.pii_formats import FORMATS, KINDS, Format


def pseudonymise(
    documents: DataFrame, key: str, *, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Replace personal data in ``text``, and add ``n_replaced`` and the sorted, distinct ``pii_kinds`` found.

    A value that fails validation, such as 31 February or an IBAN with wrong check digits, stays as it is. The exception
    is ``card_like``: sixteen digits that fail the Luhn check, as a mistyped card number does. Of two valid values, one
    that contains the other wins, then the surer one, then the first. Dates from 1900 to 2099 are known, and those with
    slashes are read month first if they can be. People's names, and digests that are labelled as such, are left.

    Every row is handled on its own and to its end, in time that follows its length. A null text stays null and, like an
    empty one, has no findings. An empty table stays empty. Other columns are passed on, except that any with the new
    names are replaced.
    """
    return _rewrite_values(documents, FeistelCipher(key), kinds)


def depseudonymise(
    documents: DataFrame, key: str, *, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Undo :func:`pseudonymise`, given the same key.

    Values come back exactly, though a date or address may lose or gain a leading zero and a month its short form. The
    exceptions are pseudonyms that happen to have a second valid reading: a day-first date with slashes that also reads
    month first, or a number that validates together with the digits next to it.
    """
    return _rewrite_values(documents, FeistelCipher(key, inverse=True), kinds)


def _rewrite_values(
    documents: DataFrame, cipher: FeistelCipher, kinds: Collection[str]
) -> DataFrame:
    if not kinds or set(kinds) - set(KINDS):
        raise ValueError(f"kinds must be some of {', '.join(KINDS)}")
    findings, new_text, found_kinds = _build_rewrite_expressions(
        cipher, frozenset(kinds)
    )
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    rows = documents.drop("n_replaced", "pii_kinds").select(
        F.struct("*").alias("row"), text
    )
    # Behind a generator the findings are computed once, also if the caller filters on the result.
    rewritten = rows.withColumn("findings", F.explode_outer(F.array(findings))).select(
        F.col("row")
        .withField("text", F.coalesce(new_text, F.col("row.text").cast("string")))
        .alias("row"),
        F.size("findings").cast("long").alias("n_replaced"),
        F.array_sort(F.array_distinct(found_kinds)).alias("pii_kinds"),
    )
    return rewritten.select("row.*", "n_replaced", "pii_kinds")


@lru_cache(4)
def _build_rewrite_expressions(
    cipher: FeistelCipher, kinds: frozenset[str]
) -> tuple[Column, Column, Column]:
    """The findings in ``text``; and given those as ``findings``, the new text if there are any, and their kinds."""
    formats = [form for form in FORMATS if form.kind in kinds]
    text, findings = F.col("text"), F.col("findings")

    def pseudonym(finding: Column) -> Column:
        return _dispatch_by_format(
            finding["format"],
            [form.rewrite for form in formats],
            finding["value"],
            cipher,
        )

    def spliced(data: Column) -> Column:
        def piece(finding: Column, place: Column) -> Column:
            gap_start = F.coalesce(F.get(findings, place - 1)["end"], F.lit(0))
            gap = F.substr(data, gap_start + 1, finding["start"] - gap_start)
            return F.concat(gap.cast("string"), pseudonym(finding))

        tail = F.substr(data, F.element_at(findings, -1)["end"] + 1)
        return F.concat_ws("", F.transform(findings, piece), tail.cast("string"))

    return (
        _resolve_overlaps(_find_valid_candidates(text, formats)),
        F.when(F.size(findings) > 0, let(text.cast("binary"), spliced)),
        F.transform(
            findings,
            lambda finding: F.lit([form.kind for form in formats])[finding["format"]],
        ),
    )


def _dispatch_by_format(
    number: Column, functions: Sequence[Callable[..., Column]], *arguments: object
) -> Column:
    """Apply the function of a format, given by its number. One that several formats share is planned once."""
    users = {
        function: [n for n, other in enumerate(functions) if other is function]
        for function in functions
    }
    return F.coalesce(
        *(
            F.when(number.isin(numbers), function(*arguments))
            for function, numbers in users.items()
        )
    )


def _find_valid_candidates(text: Column, formats: Sequence[Format]) -> Column:
    """Each one's ``start`` and ``end`` in bytes, ``format``, ``certainty`` and ``value``; by start, longest first."""

    def matches(number: int, form: Format) -> Column:
        def describe(value: Column, gap: Column) -> Column:
            consumed = F.octet_length(value) if form.unbounded else F.lit(1)
            fields = {
                "format": F.lit(number),
                "value": value,
                "gap": F.octet_length(gap),
                "consumed": consumed,
            }
            return F.when(value.isNotNull(), _struct(**fields))

        def with_gaps(values: Column) -> Column:
            return F.zip_with(
                values, F.when(F.size(values) > 0, F.split(text, form.search)), describe
            )

        return let(F.regexp_extract_all(text, F.lit(form.search), 1), with_gaps)

    def matches_if_hinted(hint: str) -> Column:
        hinted = (
            matches(number, form)
            for number, form in enumerate(formats)
            if form.hint == hint
        )
        return F.when(text.rlike(hint), _concat_non_null_arrays(*hinted))

    def place(earlier: Column, match: Column) -> Column:
        start = (
            F.when(earlier["format"] == match["format"], earlier["resume"]).otherwise(0)
            + match["gap"]
        )
        return _struct(
            format=match["format"],
            start=start,
            resume=start + match["consumed"],
            value=match["value"],
        )

    def validated(match: Column) -> Column:
        def describe(value: Column) -> Column:
            start = match["start"]
            size = F.octet_length(value)
            number = match["format"]
            certainty = F.lit([form.certainty for form in formats])[number]
            fields = {
                "format": number,
                "end": start + size,
                "certainty": certainty,
                "value": value,
            }
            return F.when(
                value.isNotNull(), _struct(start=start, shortness=-size, **fields)
            )

        return let(
            _dispatch_by_format(
                match["format"], [form.valid_part for form in formats], match["value"]
            ),
            describe,
        )

    found = F.array_compact(
        _concat_non_null_arrays(
            *map(matches_if_hinted, dict.fromkeys(form.hint for form in formats))
        )
    )
    placed = array_scan(
        found,
        _struct(format=F.lit(-1), start=F.lit(0), resume=F.lit(0), value=F.lit("")),
        place,
    )
    return F.sort_array(F.array_compact(F.transform(placed, validated)))


def _resolve_overlaps(candidates: Column) -> Column:
    """The candidates that win. Each is held until one begins after it, or a surer one reaches beyond it."""

    def held_after(held: Column, candidate: Column) -> Column:
        outdoes = (candidate["end"] > held["end"]) & (
            candidate["certainty"] > held["certainty"]
        )
        return F.when(
            (candidate["start"] >= held["end"]) | outdoes, candidate
        ).otherwise(held)

    def released(held: Column) -> Column:
        return F.filter(
            held,
            lambda one, place: F.coalesce(
                F.get(held, place + 1)["start"] >= one["end"], F.lit(True)
            ),
        )

    return let(
        candidates,
        lambda listed: let(array_scan(listed, F.get(listed, 0), held_after), released),
    )


def _concat_non_null_arrays(*arrays: Column) -> Column:
    return F.flatten(F.array_compact(F.array(*arrays)))


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
