"""Spans that might be personal data, and the features that tell whether they are. Built-in functions only.

The patterns use possessive loops and lookbehinds so that long runs of letters or digits cost linear time and no stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from reelvotes.llm.expressions import bind_once, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "secret")
CONTEXT_CHARS = 32
COUNTED_CHARACTERS = ("[0-9]", "[A-Z]", "[g-z]", " ", "-", r"\.", ":", "[(]", "/")

# Words that announce each kind of value, and words that announce a harmless number.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mailto|contact|write|reach",
    "ip": "ip|ipv6|host|client|server|address|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|telefon|téléphone|teléfono|call|mobile|cell|fax|whatsapp",
    "ssn": "ssn|social security|taxpayer",
    "secret": "password|passwd|pwd|secret|token|key|bearer",
    "harmless": "version|release|build|order|invoice|isbn|serial|tracking|sku|commit|sha|md5|checksum|section|total",
}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, at: Column) -> Column:
        weighted = digit.cast("int") * (1 + at % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(
        length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_ip(value: Column) -> Column:
    return concat(value, lit(".")).rlike(
        r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?=\.)\.){4}+$"
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the leftmost non-overlapping matches of ``pattern``, in texts where the cheaper ``clue`` occurs.

    A match that passes ``confirms`` is personal data whatever the model says.
    """

    kind: str
    clue: str
    pattern: str
    confirms: Callable[[Column], Column] = lambda value: lit(False)


_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_SPELT_AT = r" ?[\[(]at[\])] ?"
_SPELT_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        _EMAIL_LOCAL_PART + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        r"at[\])]| dot ",
        rf"{_EMAIL_LOCAL_PART}(?:{_SPELT_AT}| at (?=[\w-]++{_SPELT_DOT}))[\w-]++(?:(?:\.|{_SPELT_DOT})[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
    ),
    CandidateGenerator(
        "card", "[0-9]", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:\([0-9]{2,4}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
    ),
    CandidateGenerator(
        "ssn", "[0-9]", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "secret", "[0-9]", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{16,}+"
    ),
    CandidateGenerator("secret", "[=:]", r"""(?<=[=:] ?["']?)[^\s"'=:]{6,}+"""),
)


def _generate_candidates(
    text: Column, number: int, generator: CandidateGenerator
) -> Column:
    """The generator's matches with their places and surroundings, or null. Places follow from the gaps' lengths."""

    def located(values: Column, gaps: Column) -> Column:
        def proposal(end: Column, at: Column) -> Column:
            return struct(
                lit(number).alias("generator"),
                lit(generator.kind).alias("kind"),
                (end - length(values[at])).alias("start"),
                end.alias("end"),
                generator.confirms(values[at]).alias("confirmed"),
                values[at].alias("value"),
                lower(right(gaps[at], lit(CONTEXT_CHARS))).alias("before"),
                lower(left(gaps[at + 1], lit(CONTEXT_CHARS))).alias("after"),
            )

        ends = prefix_scan(
            transform(values, lambda value, at: length(gaps[at]) + length(value))
        )
        return transform(ends, proposal)

    def if_any(values: Column) -> Column:
        return when(
            size(values) > 0,
            bind_once(
                split(text, generator.pattern), lambda gaps: located(values, gaps)
            ),
        )

    return bind_once(regexp_extract_all(text, lit(generator.pattern), 0), if_any)


def _candidate_features(proposal: Column) -> Column:
    value = proposal["value"]
    before = proposal["before"]
    after = proposal["after"]
    own_cue = coalesce(
        *(
            when(
                proposal["kind"] == kind,
                before.rlike(rf"(?<!\pL)({CONTEXT_KEYWORDS[kind]})(?!\pL)"),
            )
            for kind in PII_KINDS
        )
    )
    of_format = [
        proposal["generator"],
        length(value),
        *(regexp_count(value, lit(group)) for group in COUNTED_CHARACTERS),
        length(regexp_extract(value, "^[0-9]*", 0)),
        length(regexp_extract(reverse(value), "^[0-9]*", 0)),
        _is_card(value),
    ]
    of_context = [
        own_cue,
        before.rlike(rf"(?<!\pL)({CONTEXT_KEYWORDS['harmless']})(?!\pL)"),
        before.rlike(r"([\pL$€£#]|[0-9][ ./-])\z"),
        after.rlike(r"^([\pL%]|[./-][0-9])"),
    ]
    return array(*(feature.cast("double") for feature in of_format + of_context))


def candidate_spans(text: Column) -> Column:
    """All proposals, overlapping ones too: ``kind``, ``start``, ``end``, ``confirmed`` and ``features``."""

    def together(lists: list[Column]) -> Column:
        return flatten(array_compact(array(*lists)))

    def described(proposal: Column) -> Column:
        kept = (
            proposal[name].alias(name) for name in ("kind", "start", "end", "confirmed")
        )
        return struct(*kept, _candidate_features(proposal).alias("features"))

    by_clue: dict[str, list[Column]] = {}
    for number, generator in enumerate(CANDIDATE_GENERATORS):
        by_clue.setdefault(generator.clue, []).append(
            _generate_candidates(text, number, generator)
        )
    proposals = together(
        [when(text.rlike(clue), together(lists)) for clue, lists in by_clue.items()]
    )
    return transform(proposals, described)
