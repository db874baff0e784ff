"""Replaces personal identifiers in text with keyed, format-preserving pseudonyms, using only Spark expressions."""

from collections.abc import Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.feistel import permute
from tillhouse.llm.frames import unwrap_rows, wrap_rows
from tillhouse.llm.identifiers import FORMATS, IdentifierFormat

# An identifier must not be part of a longer word, or of a longer dotted or dashed number.
_LEFT_BOUNDARY = "(?<![A-Za-z0-9])(?<![0-9][.-])"
_RIGHT_BOUNDARY = "(?![A-Za-z0-9]|[.-][0-9])"


def pseudonymize(
    docs: DataFrame,
    secret: str,
    formats: Sequence[IdentifierFormat] = FORMATS,
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize ``text`` and add ``identifiers``: the ``kind``, ``start`` and ``end`` of every replaced value.

    Card numbers, IBANs, social security numbers, IPv4 addresses, dates, phone numbers and e-mail addresses are matched
    by regex, validated, and permuted within their format by a Feistel network. For a given secret the mapping is
    one-to-one and deterministic across documents and runs, and it needs no lookup table or shuffle. With ``restore``
    the same secret maps pseudonyms back to their original values. The query plan contains keys derived from the
    secret, so event logs are as sensitive as the secret itself.

    Lengths are preserved, so the spans (zero-based code points, end exclusive) apply to both the input and the output
    text. A value that fails validation is left unchanged. A null text stays null and has no identifiers. Rows are
    processed independently, including duplicates. An input column named ``identifiers`` is replaced.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    # Cheap prefilter: every format contains a digit or an @, and most texts have neither.
    may_have_pii = F.col("text").rlike("[0-9@]")
    matches = F.when(
        may_have_pii, F.regexp_extract_all("text", F.lit(pattern), 0)
    ).otherwise(F.array())
    replacements = F.transform(
        "found", lambda value: _replace(value, formats, secret, restore)
    )
    gaps = F.when(F.size("new") > 0, F.split("row.text", pattern, -1)).otherwise(
        F.array("row.text")
    )
    split_docs = (
        wrap_rows(docs, found=_evaluate_once(matches))
        .withColumn("new", _evaluate_once(replacements))
        .withColumn("gaps", _evaluate_once(gaps))
    )

    new_text = F.array_join(
        F.zip_with(
            "gaps",
            "new",
            lambda gap, replacement: F.concat_ws("", gap, replacement["value"]),
        ),
        "",
    )
    updated_row = F.col("row").withField(
        "text", F.when(F.size("new") > 0, new_text).otherwise(F.col("row.text"))
    )
    spans = _spans(F.col("gaps"), F.col("new"))
    return unwrap_rows(
        split_docs.select(updated_row.alias("row"), spans.alias("identifiers")),
        "identifiers",
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator, so that Spark cannot inline it at every reference."""
    return F.explode(F.array(expr))


def _replace(
    value: Column, formats: Sequence[IdentifierFormat], secret: str, restore: bool
) -> Column:
    """Return a matched value's kind and pseudonym, or a null kind and the original value if it is invalid."""

    def replace_for_format(fmt: IdentifierFormat) -> Column:
        key = F.lit(sha256(f"{fmt.kind}:{secret}".encode()).hexdigest())
        pseudonym = fmt.rewrite(value, partial(permute, key=key, inverse=restore))
        replacement = F.struct(F.lit(fmt.kind).alias("kind"), pseudonym.alias("value"))
        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"),
            F.when(fmt.is_valid(value), replacement),
        )

    unchanged = F.struct(F.lit(None).cast("string").alias("kind"), value.alias("value"))
    return F.coalesce(*map(replace_for_format, formats), unchanged)


def _spans(gaps: Column, replacements: Column) -> Column:
    def append_end_offset(acc: Column, delta: Column) -> Column:
        return F.concat(
            acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + delta)
        )

    def make_span(replacement: Column, end: Column) -> Column:
        return F.struct(
            replacement["kind"].alias("kind"),
            (end - F.length(replacement["value"])).alias("start"),
            end.alias("end"),
        )

    deltas = F.transform(
        replacements,
        lambda replacement, i: F.length(gaps[i]) + F.length(replacement["value"]),
    )
    end_offsets = F.aggregate(deltas, F.array().cast("array<int>"), append_end_offset)
    return F.filter(
        F.zip_with(replacements, end_offsets, make_span),
        lambda span: span["kind"].isNotNull(),
    )
