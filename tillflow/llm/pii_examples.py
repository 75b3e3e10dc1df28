"""Synthetic labelled sentences for training the PII model when no annotations are available.

All values are generated from the templates below, where # is a digit, ~ a lowercase letter, ^ an
uppercase letter, % a hexadecimal digit and ! the Luhn check digit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    pmod,
    position,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillflow.llm.pii_candidates import (
    NEGATIVE_CONTEXT_KEYWORDS,
    CONTEXT_KEYWORDS,
    passes_luhn,
)

# Labelled as PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~.~~~@~~~~~.com",
        "~~~~~ [at] ~~~~ [dot] org",
        "~~~##(at)~~~~~~.de",
        "~~~~ at ~~~~~ dot net",
    ),
    "ip": (
        "1##.##.#.1##",
        "##[.]1##[.]##[.]#",
        "2%%%:%%%::%%:%%%%",
        "2%%%:%%%:%%%%:%:%%:%%%%:%%%:%%%%",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###.####.####.###!",
        "37##-######-####!",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+44 ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "0# ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
    "secret": (
        "AKIA^^^#^^^^#^^^^^^^",
        "AKIA^^^^^^^^^^^^^^^^",
        "ghp_~^#~~^^~#~^~~#^^~~#^~~^#",
    ),
}
# Labelled as PII only after a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4### #### #### ####", "5###############"),
    "phone": (
        "##########",
        "### ### ####",
        "###.###.####",
        "0### #######",
        "6## ### ###",
    ),
    "ssn": ("#########", "### ## ####"),
    "secret": ("%" * 18, "%" * 32, "%" * 40, "^~~~~~##$", "~~~~~~~####"),
}
# Hard negatives: values that resemble PII but are never labelled as such.
_NON_PII_TEMPLATES = {
    "email": ("~~~~ at ~~~~~.^~~~",),
    "ip": ("3##.4##.#.9##", "##:##:##", "#.#.2###.###"),
    "card": ("978-#-##-######-#", "1############", "#" * 24),
    "secret": ("//~~~~~.org/~~~", "^~~~~~~~~", "####-##-##"),
}
_TEMPLATES_BY_CATEGORY = {
    "plain": _UNAMBIGUOUS_TEMPLATES,
    "ambiguous": _AMBIGUOUS_TEMPLATES,
    "harmless": _NON_PII_TEMPLATES,
}
_HEX_DIGITS = "0123456789abcdef"
_PREFIXES = ("", "see ", "and then ", "de la ", "Thanks.\n", "it is ", "found in 2019 ")
_FIELD_PREFIXES = ("name = ", "note: ")
_SEPARATORS = (" ", ": ", "=", ' = "', " is ", " number: ")
_SUFFIXES = ("", ".", " and so on", ", oder", '"', "\nNext line", " (at home)")
_UNITS = (" km", " USD", " bytes", " people", ".5")


def generate_seed_examples(spark: SparkSession, n_examples: int = 8_000) -> DataFrame:
    """Generate (text, spans) rows with one value per sentence, labelled in `spans` if it is PII."""

    def choose(options: list | tuple | Column, *salts: Column | str) -> Column:
        choices = options if isinstance(options, Column) else lit(list(options))
        return choices[
            pmod(xxhash64("id", *map(lit, salts)), size(choices)).cast("int")
        ]

    def fill_placeholder(symbol: Column, index: Column) -> Column:
        alphabets = (
            string.digits,
            string.ascii_lowercase,
            string.ascii_uppercase,
            _HEX_DIGITS,
        )
        alphabet = get(lit(list(alphabets)), position(symbol, lit("#~^%")) - 1)
        return coalesce(choose(split(alphabet, ""), index), symbol)

    templates = [
        [category, kind, template, "|".join(CONTEXT_KEYWORDS[kind])]
        for category, templates_by_kind in _TEMPLATES_BY_CATEGORY.items()
        for kind, kind_templates in templates_by_kind.items()
        for template in kind_templates
    ]
    template = split(choose(["\t".join(fields) for fields in templates], "shape"), "\t")
    sampled_df = spark.range(n_examples).select(
        "id",
        choose(
            ("neutral", "neutral", "cue", "cue", "counter", "unit"), "setting"
        ).alias("setting"),
        *(
            template[i].alias(name)
            for i, name in enumerate(("clarity", "kind", "shape", "cues"))
        ),
    )
    filled_df = sampled_df.withColumn(
        "draft", array_join(transform(split("shape", ""), fill_placeholder), "")
    )
    luhn_candidates = transform(
        lit(list(string.digits)), lambda d: replace("draft", lit("!"), d)
    )
    luhn_value = when(
        col("draft").contains("!"), F.filter(luhn_candidates, passes_luhn)[0]
    )

    context = col("setting")
    separator = choose(_SEPARATORS, "joiner")
    prefix = (
        when(context == "cue", concat(choose(split("cues", r"\|"), "word"), separator))
        .when(
            context == "counter",
            concat(choose(NEGATIVE_CONTEXT_KEYWORDS, "word"), separator),
        )
        .otherwise(choose(_PREFIXES + _FIELD_PREFIXES, "word"))
    )
    suffix = when(context == "unit", choose(_UNITS, "end")).otherwise(
        choose(_SUFFIXES, "end")
    )
    parts_df = filled_df.withColumns(
        {"opening": prefix, "value": coalesce(luhn_value, "draft")}
    )

    is_pii_by_keyword = (context == "cue") & (col("clarity") != "harmless")
    is_pii = is_pii_by_keyword | ((context == "neutral") & (col("clarity") == "plain"))
    start = length("opening")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = F.filter(array(span), lambda _: is_pii)
    return parts_df.select(
        concat("opening", "value", suffix).alias("text"), spans.alias("spans")
    )
