"""SQL expressions that generate candidate PII spans from a text and extract their features for a classifier.

Generators favour recall, and their spans may overlap. Their patterns are possessive and anchored to the start of a
run, so matching takes linear time and constant stack depth on any input.
"""

from dataclasses import dataclass

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 32
_SCAN_BLOCK = 256


def luhn_sum(digits: str) -> str:
    """Build SQL for the Luhn sum of a digit string, which is a multiple of 10 if the check digit is valid."""
    weighted = "(d, i) -> int(if(i % 2 = 0, d, translate(d, '123456789', '246813579')))"
    return f"aggregate(transform(split(reverse({digits}), ''), {weighted}), 0, (total, d) -> total + d)"


# Conditions that a well-formed value of each kind must satisfy in addition to matching its pattern.
VALIDITY_RULES = {
    "email": "true",
    "ip": r"c.value RLIKE r'^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$'",
    "card": f"if(length(c.digits) BETWEEN 16 AND 19, {luhn_sum('c.digits')} % 10 = 0, false)",
    "phone": "length(c.digits) BETWEEN 8 AND 15",
}
# Minimum conditions for a match to become a candidate, even if it is malformed.
PLAUSIBILITY_RULES = {
    "email": "true",
    "ip": "true",
    "card": "length(c.digits) BETWEEN 13 AND 19",
    "phone": "length(c.digits) BETWEEN 7 AND 15",
}


@dataclass(frozen=True)
class CandidateGenerator:
    kind: str
    pattern: str
    # A cheap prefilter that must hold for the pattern to match.
    precondition: str
    # Whether a valid match counts as PII regardless of the classifier's score.
    is_base: bool = False


_AT = r"(?: ?[\[(]at[\])] ?| at | @ |@)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_HAS_AT = r"contains(text, '@') OR text RLIKE r'(?i)[ \[(]at[ \])]'"
_GROUPED_CARD = r"[0-9](?<!\w.)[0-9]{3}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})\b"
_NATIONAL_PHONE = r"[(0-9](?<![\w+].)[0-9]{1,4}+(?:(?:\) ?|[ ./-])?[0-9]{2,8}+){1,4}+\b"
_BRACKETED_PHONE = r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-]?[0-9]{4}\b"
GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
        is_base=True,
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "has_digit", is_base=True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", "has_digit", is_base=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", "has_digit", is_base=True),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[a-z][a-z0-9-]++)++",
        _HAS_AT,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        "contains(text, ':')",
    ),
    CandidateGenerator("card", _GROUPED_CARD, "has_digit"),
    CandidateGenerator("phone", _NATIONAL_PHONE, "has_digit"),
    CandidateGenerator("phone", _BRACKETED_PHONE, "has_digit AND contains(text, ')')"),
)

# Context keywords that precede each PII kind (in English, German, French and Spanish) and non-PII numbers.
CUE_WORDS = {
    "email": "e-?mail|mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv6|host|client|server|address|adresse|login|dirección",
    "card": "card|visa|mastercard|amex|credit|kreditkarte|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono|móvil",
}
NON_PII_CUE_WORDS = "version|release|build|isbn|order|invoice|serial|tracking|part|ref|id|section|page|total|date|year"


def _case_by_kind_sql(cases: dict[str, str]) -> str:
    return f"CASE c.kind {' '.join(f'WHEN {KINDS.index(kind)} THEN {case}' for kind, case in cases.items())} END"


def _has_cue_sql(cue_words: str) -> str:
    return rf"c.before RLIKE r'(?iU)\b(?:{cue_words})\b[^0-9]*$'"


def _match_count_sql(pattern: str) -> str:
    return f"regexp_count(c.value, r'{pattern}')"


# Classifier features for a candidate `c`: format features first, then context features.
FEATURES = {
    "generator": "c.generator",
    "length": "length(c.value)",
    "digits": "length(c.digits)",
    "digit_groups": _match_count_sql("[0-9]+"),
    "first_group": "length(regexp_extract(c.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(c.value), '^[0-9]*', 0))",
    "first_digit": "ascii(c.digits)",
    "spaces": _match_count_sql(" "),
    "dots": _match_count_sql(r"\."),
    "dashes": _match_count_sql("-"),
    "colons": _match_count_sql(":"),
    "brackets": _match_count_sql(r"[\[(]"),
    "elided": "contains(c.value, '::')",
    "spelt_dot": r"c.value RLIKE r'(?i)\bdot\b'",
    "bare_at": "c.value ILIKE '% at %'",
    "passes_luhn": f"if(length(c.digits) BETWEEN 13 AND 19, {luhn_sum('c.digits')} % 10 = 0, false)",
    "even_groups": "c.value RLIKE '^[0-9]{4}([^0-9]?[0-9]{4}){3}$'",
    "cue": _case_by_kind_sql(
        {kind: _has_cue_sql(words) for kind, words in CUE_WORDS.items()}
    ),
    "harmless_cue": _has_cue_sql(NON_PII_CUE_WORDS),
    "follows_number": "c.before RLIKE '[0-9][ ()./:-]{0,2}$'",
    "precedes_number": "c.after RLIKE '^[ ./:-]?[0-9]'",
}
FEATURE_ARRAY = (
    f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
)
IS_BASE = f"if(c.is_base, {_case_by_kind_sql(VALIDITY_RULES)}, false)"
# The obfuscated email pattern also matches plain addresses, which must not be counted twice in training.
IS_DUPLICATE_PLAIN_EMAIL = (
    f"NOT c.is_base AND c.value RLIKE r'^{GENERATORS[0].pattern}$'"
)


def sql_let(name: str, value: str, body: str) -> str:
    """Build a SQL let binding that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def running(values: str, combine_template: str) -> str:
    """Build SQL for a prefix scan over n non-negative integers, producing n + 1 results that start at 0.

    `combine_template` is a format string with two placeholders. Appending copies the array, so long arrays are
    scanned in blocks, and each block is then combined with the running total of the preceding blocks.
    """

    def scan_sql(array: str) -> str:
        step = combine_template.format("element_at(done, -1)", "next")
        return (
            f"aggregate({array}, array(0), (done, next) -> array_append(done, {step}))"
        )

    block = f"slice(whole, b * {_SCAN_BLOCK} + 1, {_SCAN_BLOCK})"
    block_scans = f"transform(sequence(0, int(size(whole) / {_SCAN_BLOCK})), b -> {scan_sql(block)})"
    adjusted_block = f"transform(slice(part, 1, {_SCAN_BLOCK}), own -> {combine_template.format('carried[b]', 'own')})"
    block_prefixes = scan_sql("transform(parts, part -> element_at(part, -1))")
    flattened = sql_let(
        "carried",
        block_prefixes,
        f"flatten(transform(parts, (part, b) -> {adjusted_block}))",
    )
    return sql_let("whole", values, sql_let("parts", block_scans, flattened))


def _candidates_sql(generator_index: int, generator: CandidateGenerator) -> str:
    """Build SQL for one generator's candidates, deriving offsets and context from the gaps between matches."""
    candidate = f"""named_struct(
        'generator', {generator_index}, 'kind', {KINDS.index(generator.kind)}, 'is_base', {generator.is_base},
        'start', ends[i + 1] - length(hit), 'stop', ends[i + 1], 'value', hit,
        'digits', regexp_replace(hit, '[^0-9]+', ''),
        'before', right(concat(if(i = 0, '', right(hits[i - 1], 1)), gaps[i]), {CONTEXT_CHARACTERS}),
        'after', left(concat(left(gaps[i + 1], 2), nvl(get(hits, i + 1), '')), 2))"""
    end_offsets = running(
        "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", "{} + {}"
    )
    candidates = sql_let(
        "ends",
        end_offsets,
        f"filter(transform(hits, (hit, i) -> {candidate}), c -> {PLAUSIBILITY_RULES[generator.kind]})",
    )
    candidates = sql_let("gaps", f"split(text, r'{generator.pattern}')", candidates)
    matches = f"if({generator.precondition}, regexp_extract_all(text, r'{generator.pattern}', 0), array())"
    return sql_let("hits", matches, f"if(size(hits) = 0, array(), {candidates})")


# All candidates in the non-null column `text`.
CANDIDATES_SQL = sql_let(
    "has_digit",
    "text RLIKE '[0-9]'",
    f"concat({', '.join(_candidates_sql(index, generator) for index, generator in enumerate(GENERATORS))})",
)
