"""Personal data in texts: patterns propose spans, validators confirm them, nearby words adjust the score.

It is one pass of built-in functions with no shuffle. A null text is the empty text and has no spans.
Texts are scanned whole. Every row, repeated or not and whatever its other columns hold, comes back once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm import spans
from gridledger.llm.frames import null_to_empty

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
# Words that mark a number as something other than personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "tracking",
    "dummy",
    "placeholder",
)
# The countries whose IBANs end on a full group of four, by length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}


def passes_luhn(digits: Column) -> Column:
    """Whether a text of digits ends in the right Luhn check digit."""

    def worth(digit: Column, place: Column) -> Column:
        scaled = (F.ascii(digit) - ord("0")) * (place % 2 + 1)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    worths = F.transform(F.split(F.reverse(digits), ""), worth)
    return F.aggregate(worths, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an IBAN without spaces has the right check digits (ISO 7064)."""

    def append(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        digit = remainder * 10 + code - ord("0")
        letter = remainder * 100 + code - ord("A") + 10
        return F.when(code <= ord("9"), digit).otherwise(letter) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), append) == 1


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(13, 19) & passes_luhn(
        _extract_digits(value)
    )


def _iban_pattern() -> str:
    """Groups of four end at a shorter one, or at their country's length, so that a following `BIC` is left out."""
    counted = (
        f"(?<={codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    bodies = "|".join([*counted, "[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"])
    return rf"[A-Z](?<![A-Za-z0-9].)[A-Z](?=[0-9])(?:{bodies})\b"


def _is_iban(value: Column) -> Column:
    account = F.replace(value, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. A match that fails `confirms` is dropped, and its text is not tried again."""

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    confirms: Callable[[Column], Column] | None = None


# Possessive repeats and look-behinds keep the patterns linear, and off the stack, on long runs of letters or digits.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("mail", "email", "contact", "write"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        ("ip", "host", "client", "address"),
        _is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        ("card", "credit", "debit", "cvv", "expires"),
        _is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        ("phone", "tel", "call", "mobile", "fax"),
        _is_phone,
    ),
)
DEFAULT_RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban", _iban_pattern(), 0.8, ("iban", "account", "bank", "transfer"), _is_iban
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        ("ssn", "social"),
        _is_ssn,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![0-9+.-].)(?<![0-9] .)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    output: str = "pii",
) -> DataFrame:
    """Set column `output` to the confirmed (kind, start, end, score) of `text`, by recognizer and then start.

    A score starts at the recognizer's own. It rises by `CONTEXT_WEIGHT` if one of its context words lies
    within `CONTEXT_CHARS` of the span, and falls as much for a word such as "invoice" or "version".
    """
    return docs.withColumn(output, _find_pii_spans(null_to_empty("text"), recognizers))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """All rows of `docs`, with spans of at least `min_score` replaced by labels like `[EMAIL]`. Nulls stay."""
    likely = F.filter(
        _find_pii_spans(null_to_empty("text"), recognizers),
        lambda span: span.score >= min_score,
    )
    redacted = spans.mask(
        F.col("text"), likely, lambda span: F.format_string("[%s]", F.upper(span.kind))
    )
    return docs.withColumn("text", redacted)


def _find_pii_spans(text: Column, recognizers: Sequence[Recognizer]) -> Column:
    return F.concat(
        *(_apply_recognizer(text, recognizer) for recognizer in recognizers)
    )


def _apply_recognizer(text: Column, recognizer: Recognizer) -> Column:
    def scored(wide_text: Column, match: Column) -> Column:
        before = spans.excerpt(wide_text, match.start - CONTEXT_CHARS, match.start)
        around = F.concat_ws(
            " ", before, spans.excerpt(wide_text, match.end, match.end + CONTEXT_CHARS)
        )
        evidence = _keyword_indicator(around, recognizer.context) - _keyword_indicator(
            around, _NEGATIVE_CONTEXT_WORDS
        )
        score = F.greatest(
            F.lit(0.0),
            F.least(
                F.lit(1.0), F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 6)
            ),
        )
        place = (match.start.alias("start"), match.end.alias("end"))
        return F.struct(
            F.lit(recognizer.kind).alias("kind"), *place, score.alias("score")
        )

    def score_all(found: Column) -> Column:
        each = spans.bind(
            spans.to_fixed_width(text),
            lambda wide: F.transform(found, lambda match: scored(wide, match)),
        )
        return F.when(F.size(found) > 0, each).otherwise(F.array())

    proposed = spans.matches(text, recognizer.pattern)
    if recognizer.confirms:
        proposed = F.filter(proposed, lambda match: recognizer.confirms(match.value))
    return spans.bind(proposed, score_all)


def _keyword_indicator(text: Column, words: Sequence[str]) -> Column:
    """1 if `text` holds one of `words` as a whole word, in any case; else 0."""
    wanted = F.lit([word.lower() for word in words]).cast("array<string>")
    return F.arrays_overlap(F.split(F.lower(text), r"\P{L}+"), wanted).cast("int")
