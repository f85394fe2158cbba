"""Generate synthetic training examples for the PII detector when no labelled data is available.

Synthetic PII values and hard negatives are inserted between snippets of the corpus, with and without the cue words
that usually precede them, so their offsets are known by construction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    length,
    lit,
    pmod,
    regexp_extract,
    split,
    substring,
    transform,
    try_element_at,
)

from playmart.llm.documents import prepare_texts
from playmart.llm.pii_candidates import luhn_sum
from playmart.sources.scratch import materialize

# The alphabet for each format placeholder. A trailing % is a valid check digit, and a trailing ! an invalid one.
ALPHABETS = {
    "#": "0123456789",
    "N": "23456789",
    "~": "abcdefghiklmnoprstuw",
    "X": "0123456789abcdef",
    "?": "0123456789    .-",
}
# Labelled as phone numbers unless preceded by a non-PII cue.
SERIAL_LIKE_PHONES = ["N##-N##-####", "N##.N##.####"]
# Formats that identify their PII kind without a cue.
UNAMBIGUOUS_FORMATS = {
    "email": [
        "~~~~.~~~@~~~~~.com",
        "~~~~~ [at] ~~~~~~ [dot] org",
        "~~~.~~~~(at)~~~~~.de",
        "~~~~##[at]~~~~[dot]~~~~[dot]net",
        "~~~~~~ at ~~~~~ dot com",
        "~~~~ AT ~~~~~~~ DOT co DOT uk",
        "~~~~~ @ ~~~~~.com",
    ],
    "ip": [
        "2XXX:XXXX:XXX:XXXX:XX:XXXX:XXXX:XXX",
        "2XXX:XXX::XXXX:X",
        "fe80::XXX:XXXX:XXXX:XXXX",
        "1#.##.1##.#",
    ],
    "card": [
        "4##############%",
        "5### #### #### ###%",
        "N###.####.####.###%",
        "3### ###### ####%",
    ],
    "phone": [
        *SERIAL_LIKE_PHONES,
        "(N##) N##-####",
        "(0##) #### ####",
        "0N ## ## ## ##",
        "+## ### #######",
        "+# (###) ###-####",
    ],
}
# Formats that count as PII only when preceded by a cue.
AMBIGUOUS_FORMATS = {
    "email": [],
    "ip": [],
    "card": [
        "N##############!",
        "5### #### #### ###!",
        "N###-####-####-###!",
        "3### ###### ####!",
        "3#############!",
    ],
    "phone": [
        "N#########",
        "0### #######",
        "N##-####",
        "N## ### ###",
        "0##/#######",
        "N## N## ####",
    ],
}
NON_PII_FORMATS = [
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/1#/20##",
    "19##-20##",
    "1#:0#:3#",
    "XX:XX:XX:XX:XX:XX",
    "978-#-###-#####-#",
    "N#.9##.####.#",
    "3##.4##.#.7##",
    "#.###.###",
    "N####.##",
    "N#######",
    "###-##-####",
    "######################",
    "## ## ### ##",
    "#?#?#?#?#?#",
    "#?#?#?#?#?#?#?#?#!",
    "#?#?#?#?#?#?#?#?#?#?#!",
    "##?#######?#######!",
    "##############!",
    "+# ###",
    "+##.##",
    "19##",
    "##",
    "~~~~ at ~~~~~.com (~~~)",
    "~~~ at ~~~~.~~~~ (~~)",
]
CUE_PREFIXES = {
    "email": ["email: ", "write to ", "correo "],
    "ip": ["from host ", "IP "],
    "card": ["card number ", "Visa: ", "Kreditkarte "],
    "phone": ["call ", "Tel.: ", "phone number is ", "téléphone "],
}
NON_PII_CUE_PREFIXES = [
    "order ",
    "invoice no. ",
    "version ",
    "serial: ",
    "tracking number ",
]
SUFFIXES = [" ", " ", ". ", ", ", "!! ", " 2.75 "]


def _templates() -> list[tuple[str, str, str]]:
    """Return (kind, cue prefix, format) templates. The kind is empty for negative examples."""
    ambiguous_formats = [
        fmt for formats in AMBIGUOUS_FORMATS.values() for fmt in formats
    ]
    templates = [
        ("", cue, fmt)
        for fmt in NON_PII_FORMATS + ambiguous_formats
        for cue in ["", "", *NON_PII_CUE_PREFIXES]
    ]
    templates += [
        ("", cue, fmt) for fmt in SERIAL_LIKE_PHONES for cue in NON_PII_CUE_PREFIXES
    ]
    for kind, cues in CUE_PREFIXES.items():
        templates += [
            (kind, cue, fmt)
            for fmt in UNAMBIGUOUS_FORMATS[kind]
            for cue in ["", "", "", "2.75 ", *cues]
        ]
        templates += [
            (kind, cue, fmt) for fmt in AMBIGUOUS_FORMATS[kind] for cue in cues
        ]
        templates += [
            ("", cues[0], fmt)
            for fmt in NON_PII_FORMATS
            if kind != "phone" or not fmt.startswith("N")
        ]
    return templates


def _fill_format(fmt: Column, seed: Column) -> Column:
    alphabets = create_map(
        *(lit(part) for entry in ALPHABETS.items() for part in entry)
    )

    def sample_char(symbol: Column, position: Column) -> Column:
        alphabet = coalesce(try_element_at(alphabets, symbol), symbol)
        return substring(
            alphabet, pmod(F.hash(seed, position), length(alphabet)) + 1, 1
        )

    return array_join(transform(split(fmt, ""), sample_char), "")


def _with_check_digit(col_name: str) -> Column:
    checksum = luhn_sum(f"concat(regexp_replace({col_name}, '[^0-9]', ''), '0')")
    check_digit = f"pmod(int(endswith({col_name}, '!')) - {checksum}, 10)"
    return expr(
        f"if({col_name} RLIKE '[%!]$', regexp_replace({col_name}, '.$', string({check_digit})), {col_name})"
    )


def generate_examples(docs_df: DataFrame, num_examples: int = 8000) -> DataFrame:
    """Generate `num_examples` rows of (text, spans) for `fit_detector`, with context from at most that many documents.

    Context snippets contain no digits or at signs, to avoid introducing unlabelled PII. If the corpus has no usable
    snippets, the values are generated without context.
    """
    spark = docs_df.sparkSession
    excerpt = substring("text", pmod("text_hash", length("text") + 1).cast("int"), 160)
    snippets_df = prepare_texts(docs_df).select(
        "text_hash", regexp_extract(excerpt, r" ([^0-9@]{20,80}) ", 1).alias("words")
    )
    contexts_df = (
        snippets_df.filter("words <> ''").orderBy("text_hash").limit(num_examples)
    )
    contexts_df = materialize(
        contexts_df.selectExpr(
            "words", "row_number() OVER (ORDER BY text_hash) - 1 AS place"
        )
    )
    num_contexts = max(contexts_df.count(), 1)

    examples_df = spark.range(num_examples)
    for context_col, offset in (("before", 0), ("after", 1)):
        examples_df = examples_df.withColumn(
            "place", (col("id") + offset) % num_contexts
        )
        examples_df = examples_df.join(
            broadcast(contexts_df.toDF(context_col, "place")), "place", "left"
        )
    templates = ["|".join(template) for template in _templates()]
    template_fields = split(
        split(lit("\n".join(templates)), "\n")[col("id") % len(templates)], r"\|"
    )
    examples_df = examples_df.select(
        template_fields[0].alias("kind"),
        concat_ws(" ", "before", template_fields[1]).alias("lead"),
        _fill_format(template_fields[2], col("id")).alias("value"),
        concat(
            lit(SUFFIXES)[pmod(F.hash("id"), len(SUFFIXES))], coalesce("after", lit(""))
        ).alias("rest"),
    ).withColumn("value", _with_check_digit("value"))
    span = "named_struct('kind', kind, 'start', length(lead), 'stop', length(lead) + length(value))"
    return examples_df.selectExpr(
        "concat(lead, value, rest) AS text",
        f"if(kind = '', array(), array({span})) AS spans",
    )
