"""SQL expressions that generate candidate PII spans and extract their format and context features.

The patterns use possessive quantifiers and start matching only at the boundary of a character run, so they take
linear time and constant stack space regardless of text length.
"""

from typing import NamedTuple

from stayline.llm.spans import let, sql_string_literals, prefix_scan_sql

CONTEXT_CHARACTERS = 32
_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"


def luhn_sum(digits: str) -> str:
    """Return SQL for the Luhn checksum of a digit string, which is a multiple of 10 for a valid card number."""
    digit_value = "IF(place % 2 = 0, ascii(digit) - 48, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[ascii(digit) - 48])"
    values = f"transform(split(reverse({digits}), ''), (digit, place) -> {digit_value})"
    return f"aggregate({values}, 0, (total, item) -> total + item)"


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost, non-overlapping matches of ``pattern``, prefiltered by ``anchor``.

    Every match must contain a match of ``anchor``. If set, the ``check`` predicate on ``span`` alone decides whether
    a candidate is accepted. Otherwise the model scores it, using the ``cue`` words that often precede this PII kind.
    """

    kind: str
    anchor: str
    pattern: str
    check: str | None = None
    cue: str | None = None


_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
RULE_BASED_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        check="true",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        check="forall(split(span.value, '[.]'), part -> double(part) <= 255)",
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        check=let(
            f"length(digits) <= 19 AND {luhn_sum('digits')} % 10 = 0", digits=_DIGITS
        ),
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=f"length({_DIGITS}) IN (10, 11, 12, 13, 14, 15)",
    ),
)
MODEL_SCORED_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        r"(?i)at[\])]|dot[\]) ]",
        rf"(?i)(?<![\w.+-])[\w.+-]++(?:{_AT}| at (?=[\w.-]++{_DOT}))[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++",
        cue="mail|contact|write|reach|courriel|correo",
    ),
    CandidateGenerator(
        "long_ip",
        ":",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
        cue=r"\bip|address|host|client",
    ),
    CandidateGenerator(
        "loose_card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
        cue="card|visa|amex|karte|carte|tarjeta",
    ),
    CandidateGenerator(
        "local_phone",
        "[0-9]",
        r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
        cue=r"phone|\btel|\btél|call|mobile|\bcell|\bfax|móvil",
    ),
    CandidateGenerator(
        "national_id",
        "[0-9]",
        r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        cue=r"\bssn|social security|tax id|passport",
    ),
)
GENERATORS = RULE_BASED_GENERATORS + MODEL_SCORED_GENERATORS

# A number that follows one of these words is rarely PII.
_NEGATIVE_CUES = r"order|invoice|isbn|serial|version|tracking|total|price|\bref|\bsku|\bpart\b|timestamp"
_CUE_MATCH_CASES = " ".join(
    f"WHEN '{g.kind}' THEN lower(span.before) RLIKE {sql_string_literals([g.cue])}"
    for g in MODEL_SCORED_GENERATORS
)
FEATURES = {
    **{f"is_{g.kind}": f"span.kind = '{g.kind}'" for g in MODEL_SCORED_GENERATORS},
    "characters": "length(span.value)",
    "digits": f"length({_DIGITS})",
    "groups": "regexp_count(span.value, '[0-9A-Za-z]+')",
    "first_group": "length(regexp_extract(span.value, '[0-9A-Za-z]+', 0))",
    "last_group": "length(regexp_extract(reverse(span.value), '[0-9A-Za-z]+', 0))",
    "first_digit": f"ascii({_DIGITS})",
    "spaces": "regexp_count(span.value, ' ')",
    "dashes": "regexp_count(span.value, '-')",
    "dots": "regexp_count(span.value, '[.]')",
    "brackets": r"regexp_count(span.value, r'[\])]')",
    "shortened": "contains(span.value, '::')",
    "has_year": r"span.value RLIKE r'\b(19|20)[0-9]{2}\b'",
    "known_domain": r"lower(span.value) RLIKE r'\b(com|org|net|edu|gov|io|uk|de|fr|es)$'",
    "passes_luhn": let(
        f"length(digits) <= 19 AND {luhn_sum('digits')} % 10 = 0", digits=_DIGITS
    ),
    "cued": f"CASE span.kind {_CUE_MATCH_CASES} END",
    "counter_cued": f"lower(span.before) RLIKE {sql_string_literals([_NEGATIVE_CUES])}",
    "joined_before": r"right(span.before, 1) RLIKE r'[\w$£€#/=.+-]'",
    "joined_after": r"span.after RLIKE r'^(\w|%|[./-]\w)'",
}


def candidates(generators: tuple[CandidateGenerator, ...] = GENERATORS) -> str:
    """Return SQL for the candidate spans in ``text``, each with its ``value`` and ``before`` and ``after`` context.

    Candidates of different kinds may overlap. Those that fail their generator's check are filtered out.
    """
    anchor_aliases = {
        anchor: f"anchor_{i}"
        for i, anchor in enumerate(dict.fromkeys(g.anchor for g in generators))
    }
    candidate_arrays = ", ".join(
        f"IF({anchor_aliases[g.anchor]}, {_candidate_spans_sql(g)}, array())"
        for g in generators
    )
    anchor_checks = {
        alias: f"whole RLIKE {sql_string_literals([anchor])}"
        for anchor, alias in anchor_aliases.items()
    }
    return let(
        f"concat({candidate_arrays})",
        whole="make_valid_utf8(coalesce(text, ''))",
        **anchor_checks,
    )


def features() -> str:
    """Return SQL that computes the ``FEATURES`` of ``span`` as an array of doubles."""
    return f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"


def _candidate_spans_sql(generator: CandidateGenerator) -> str:
    """Return SQL for one generator's spans. Spark gives no match offsets, so sum the match and gap lengths instead."""
    pattern = sql_string_literals([generator.pattern])
    span = f"""named_struct(
        'start', ends[place + 1] - length(hit), 'end', ends[place + 1], 'kind', '{generator.kind}', 'value', hit,
        'before', substring(gaps[place], -{CONTEXT_CHARACTERS}), 'after', left(gaps[place + 1], 2))"""
    valid_spans = let(
        f"filter(transform(hits, (hit, place) -> {span}), span -> {generator.check or 'true'})",
        gaps=f"split(whole, {pattern})",
        ends=prefix_scan_sql(
            "transform(hits, (hit, place) -> length(gaps[place]) + length(hit))"
        ),
    )
    return let(
        f"IF(size(hits) > 0, {valid_spans}, array())",
        hits=f"regexp_extract_all(whole, {pattern}, 0)",
    )
