"""Synthetic labelled sentences for bootstrapping a PII model until real annotations are available.

All values are fake, generated at random from the templates below. Placeholders: `#` is a digit,
`%` a digit from 2 to 9, `~` a lowercase letter, `^` an uppercase letter, `&` a hex digit and `*` an
alphanumeric character. A trailing `!` is the Luhn check digit.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from shoplake.llm.pii_candidates import extract_digits, luhn_remainder

DIGITS = "0123456789"
SMALL = "abcdefghijklmnopqrstuvwxyz"
PLACEHOLDER_ALPHABETS = {
    "#": DIGITS,
    "%": DIGITS[2:],
    "~": SMALL,
    "^": SMALL.upper(),
    "&": DIGITS + SMALL[:6],
    "*": DIGITS + SMALL + SMALL.upper(),
}

PLAIN_CONTEXTS = [
    "{}",
    "~~~~ ~~~ {} ~~~~~",
    "~~~~~ {}.",
    "~~~, {}, ~~~~",
    "~~~~.\n{}\n~~~",
    '~~~~~: "{}"',
]
NUMERIC_CONTEXTS = [
    "~~~ {} 1##.##.#.## ~~~",
    "~~~ ################ {} ~~",
    "~~ {} ################",
]
NON_PII_CONTEXTS = [
    "Order {} was sent",
    "Invoice no. {}",
    "Serial: {}",
    "tracking id {}.",
    "Ref {} ~~~",
]
HASH_CONTEXTS = ["commit {}", 'checksum = "{}"', "sha256: {}", "build {} ~~~~"]
EMAIL_CONTEXTS = ["Write to {} ~~~", "E-mail: {}", "contact {}."]
PHONE_CONTEXTS = [
    "Call me on {} ~~~",
    "Phone: {}",
    "Tel. {}, ~~~~",
    "~~ mobile number is {}.",
]
CARD_CONTEXTS = ["Card number: {}", "paid by Visa {} ~~~", "credit card {}."]
SECRET_CONTEXTS = [
    'token = "{}"',
    "API_KEY={}",
    "Authorization: Bearer {}",
    "~~~ password is {} ~~",
]

LOCAL_PHONE_FORMATS = [
    "%#########",
    "%#### #####",
    "%##-####",
    "0%# #### ####",
    "0% ## ## ## ##",
    "0%##/######",
]
UNCHECKED_CARD_FORMATS = [
    "4###############",
    "5### #### #### ####",
    "4###-####-####-####",
]
DIGEST_FORMATS = ["&" * 32, "&" * 40, "&" * 64]

# Each entry is (PII kind or None for a hard negative, context templates, value formats).
EXAMPLE_TEMPLATES = [
    (
        "email",
        PLAIN_CONTEXTS + EMAIL_CONTEXTS,
        ["~~~~~@~~~~.com", "~~~.~~##@~~~#.~~~~.org", "~~é~@~~ü~.de"],
    ),
    (
        "email",
        PLAIN_CONTEXTS + EMAIL_CONTEXTS,
        ["~~~~ [at] ~~~~ [dot] com", "~~~(at)~~~~.org", "~~~ at ~~~~ dot net"],
    ),
    ("email", EMAIL_CONTEXTS, ["~~~~~ @ ~~~~~.com", "~~~.~~~ at ~~~~ dot co dot uk"]),
    (
        None,
        ["@~~~~ ~~~ {} ~~~", "~~ {}, @~~~~~"],
        ["~~~~ at ~~~~~.com", "## @ #.##", "~~~~~@#.#.#"],
    ),
    (
        "ip",
        PLAIN_CONTEXTS + NUMERIC_CONTEXTS + ["client IP {}"],
        ["1##.1##.#.%#", "%#.#.1##.#", "%#[.]#[.]1##[.]#"],
    ),
    (
        "ip",
        PLAIN_CONTEXTS + ["host {}"],
        ["2&&&" + ":&&&&" * 7, "2&&&:&&&::&&&:&&&&", "fe80::&&&&:&&&:&&&&"],
    ),
    (
        None,
        PLAIN_CONTEXTS + ["version {}"],
        ["9##.%#.4##.#", "#.#.#.#.#.#", "1#:3#:4#", "#:0#:1#:2#"],
    ),
    (
        "card",
        PLAIN_CONTEXTS + NUMERIC_CONTEXTS + CARD_CONTEXTS,
        ["4##############!", "5##############!", "2##############!"],
    ),
    (
        "card",
        PLAIN_CONTEXTS + CARD_CONTEXTS,
        ["4### #### #### ###!", "5###.####.####.###!", "37## ###### ####!"],
    ),
    ("card", CARD_CONTEXTS, UNCHECKED_CARD_FORMATS + ["4###########!"]),
    (
        None,
        PLAIN_CONTEXTS + NUMERIC_CONTEXTS + NON_PII_CONTEXTS,
        ["#" * 16, "#" * 13, "#" * 18, "978-#-###-#####-#"],
    ),
    (
        None,
        PLAIN_CONTEXTS + NON_PII_CONTEXTS,
        UNCHECKED_CARD_FORMATS + ["19## 19## 20## 20##"],
    ),
    (
        "phone",
        PLAIN_CONTEXTS + NUMERIC_CONTEXTS + PHONE_CONTEXTS,
        ["+1 (###) %##-####", "+1-%##-%##-####", "(%##) %##-####"],
    ),
    (
        "phone",
        PLAIN_CONTEXTS + PHONE_CONTEXTS,
        ["%##-%##-####", "%##.%##.####", "+%# %# #### ####", "+%# %####/#####"],
    ),
    ("phone", PHONE_CONTEXTS, LOCAL_PHONE_FORMATS + ["%## %## ####"]),
    (
        None,
        PLAIN_CONTEXTS + NON_PII_CONTEXTS,
        LOCAL_PHONE_FORMATS + ["%## ### ###", "#########", "%#######"],
    ),
    (None, NON_PII_CONTEXTS, ["%##-%##-####", "%##.%##.####", "###-##-####"]),
    (
        None,
        PLAIN_CONTEXTS + PHONE_CONTEXTS,
        [
            "20##-0%-1#",
            "1#.0%.20##",
            "1#/0%/19##",
            "19##-20##",
            "%.###.###",
            "#.#######",
        ],
    ),
    ("ssn", PLAIN_CONTEXTS + ["SSN: {}"], ["###-##-####"]),
    ("ssn", ["SSN: {}", "social security number {}."], ["#########", "### ## ####"]),
    (
        "iban",
        PLAIN_CONTEXTS + ["IBAN {}"],
        ["^^##" + " ####" * 4 + " ##", "^^" + "#" * 20, "^^##^^^^" + "#" * 14],
    ),
    (
        None,
        PLAIN_CONTEXTS + NON_PII_CONTEXTS,
        ["^^##########", "^^#########^^", "^^## ^^^^ ^^^^"],
    ),
    (
        "secret",
        SECRET_CONTEXTS,
        DIGEST_FORMATS + ["*" * 23 + "#", "#" + "*" * 42 + "=", "^^^^##^^^^#^^^^^^#^^"],
    ),
    (
        "secret",
        PLAIN_CONTEXTS + SECRET_CONTEXTS,
        ["~~~_#" + "*" * 35, "~~-#" + "*" * 47],
    ),
    (
        None,
        PLAIN_CONTEXTS + HASH_CONTEXTS,
        DIGEST_FORMATS + ["&&&&&&&&-&&&&-&&&&-&&&&-" + "&" * 12],
    ),
    (
        None,
        PLAIN_CONTEXTS + ["https://~~~~.{}"],
        ["com/~~~~/20##/~~~~-~~~~~-~~~", "~~~~~_~~~~~~_~~~~_v#_~~~"],
    ),
]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` and ground-truth `spans`.

    The output is deterministic for a given seed. About 10% of the texts are uppercased.
    """
    templates = from_json(
        lit(
            json.dumps(
                [
                    dict(zip(("kind", "settings", "formats"), entry))
                    for entry in EXAMPLE_TEMPLATES
                ]
            )
        ),
        "array<struct<kind: string, settings: array<string>, formats: array<string>>>",
    )
    template, value = col("family"), col("value")
    context_parts = split(
        _fill_template(_random_choice(template["settings"], "setting"), "around"),
        r"\{\}",
    )
    check_digit = (10 - luhn_remainder(concat(extract_digits(value), lit("0")))) % 10
    start = length(col("setting")[0])
    stop = start + length(value)
    span = struct(
        template["kind"].alias("kind"), start.alias("start"), stop.alias("stop")
    )
    text = concat(col("setting")[0], value, col("setting")[1])
    return (
        spark.range(seed << 32, (seed << 32) + count)
        .withColumn("family", templates[col("id") % len(EXAMPLE_TEMPLATES)])
        .withColumn("setting", context_parts)
        .withColumn(
            "value",
            _fill_template(_random_choice(template["formats"], "format"), "value"),
        )
        .withColumn("value", replace(value, lit("!"), check_digit.cast("string")))
        .select(
            when(_random_index(lit(10), "case") == 0, upper(text))
            .otherwise(text)
            .alias("text"),
            F.filter(array(span), lambda x: x["kind"].isNotNull()).alias("spans"),
        )
    )


def _random_index(count: Column, *salts: Column | str) -> Column:
    return pmod(xxhash64("id", *map(lit, salts)), count).cast("int")


def _random_choice(options: Column, salt: str) -> Column:
    return options[_random_index(size(options), salt)]


def _fill_template(template: Column, salt: str) -> Column:
    alphabets = create_map(
        *(lit(part) for entry in PLACEHOLDER_ALPHABETS.items() for part in entry)
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = coalesce(try_element_at(alphabets, char), char)
        return substring(alphabet, _random_index(length(alphabet), salt, index) + 1, 1)

    return array_join(transform(split(template, ""), fill_placeholder), "")
