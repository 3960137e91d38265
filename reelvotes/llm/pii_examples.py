"""Synthetic sentences with labelled PII, for training a detector when no annotated data is available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    inline,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

# Placeholders used in the formats below. Each is replaced with a random character from its alphabet.
ALPHABETS = {
    "#": "0123456789",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "%": "0123456789abcdef",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
}

NEUTRAL_PREFIXES = ("", "???? ", "see ", "?? the ", "(")
NON_PII_PREFIXES = (
    "order ",
    "Invoice no. ",
    "ISBN ",
    "serial: ",
    "tracking ",
    "total $",
    "build ",
    "SKU-",
    "ref",
)
SUFFIXES = ("", ".", ", ????? ???", " ??? ??????", ")", "\n?????")
PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
)
NUMBER_FORMATS = (
    "#" * 7,
    "#" * 9,
    "#" * 10,
    "#" * 11,
    "#" * 16,
    "### ### ###",
    "###-####",
    "#### #### #### ####",
)
DIGEST_FORMATS = (
    "%" * 18,
    "%" * 24,
    "%" * 32,
    "%" * 40,
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
)

# Each template is (PII kind or None for non-PII, possible prefixes, value formats).
TEMPLATES = (
    (
        "email",
        ("mail ", "Contact: ", *NEUTRAL_PREFIXES),
        ("???? [at] ????? [dot] org", "??.????(at)????.net", "????## at ????? dot com"),
    ),
    (
        "ip",
        ("host ", "client ", *NEUTRAL_PREFIXES),
        ("2001:db8::%%%%", "fe80::%%%:%%%%:%%%%", "2%%%" + ":%%%%" * 7),
    ),
    (
        "card",
        ("card ", "Visa: ", "credit card no. ", "Karte "),
        ("#" * 16, "#### #### #### ####", "####.####.####.####"),
    ),
    ("phone", ("call ", "Tel: ", *NEUTRAL_PREFIXES), PHONE_FORMATS),
    (
        "phone",
        ("call me on ", "Phone: ", "fax ", "Telefon ", "mobile "),
        ("#" * 10, "#" * 11, "### ### ###", "###-####"),
    ),
    ("ssn", ("SSN ", *NEUTRAL_PREFIXES), ("###-##-####",)),
    ("ssn", ("SSN: ", "social security number "), ("#" * 9, "### ## ####")),
    (
        "secret",
        ("key ", *NEUTRAL_PREFIXES),
        ("AKIA^^^^^^^#^^^^^^^^", "ghp_" + "?^#?^?" * 6, "sk-" + "^?#?" * 8),
    ),
    (
        "secret",
        ("password=", 'token = "', "api_key: ", "Bearer ", "secret "),
        DIGEST_FORMATS,
    ),
    (
        "secret",
        ("password=", "pwd: ", "Password: '"),
        ("??????##", "^?????#!", "?????????"),
    ),
    (
        None,
        NON_PII_PREFIXES,
        (*PHONE_FORMATS, *NUMBER_FORMATS, "###-##-####", "978-#-###-#####-#"),
    ),
    (None, NEUTRAL_PREFIXES, NUMBER_FORMATS),
    (
        None,
        ("call in ", "card of ", *NEUTRAL_PREFIXES),
        ("##", "###", "19##", "20##-0#-1#", "1#.0#.20##", "1#/0#/20##", "19##-20##"),
    ),
    (
        None,
        ("at ", *NEUTRAL_PREFIXES),
        (
            "1#:3#:2#",
            "20##-0#-2# 1#:0#:4#",
            "2#/0#/20## 0#:1#",
            "## ## ##",
            "###.##",
            "##.######",
            "# ### ###",
            "######",
        ),
    ),
    (
        None,
        ("version ", "v", *NEUTRAL_PREFIXES),
        ("1#.#.1####.###", "#.#.3##.#", "#.##.#"),
    ),
    (
        None,
        ("commit ", "md5=", "sha: ", "id=", *NEUTRAL_PREFIXES),
        (*DIGEST_FORMATS, "?????-????-20##-?????", "??????_?????_v#_???"),
    ),
    (
        None,
        ("Note: ", "name=", 'class="', "https:"),
        ("????????", "??????##", "//????.org/?????"),
    ),
)


def _random_choice(choices: Column, *seed: Column | str) -> Column:
    return choices[pmod(xxhash64("id", *seed), size(choices)).cast("int")]


def _fill_random_template(formats_col: str) -> Column:
    """Pick a random format from the array column ``formats_col`` and fill in its placeholders."""
    alphabets = create_map(
        *(lit(item) for entry in ALPHABETS.items() for item in entry)
    )

    def fill_placeholder(char: Column, i: Column) -> Column:
        return _random_choice(
            split(coalesce(alphabets[char], char), ""), lit(formats_col), i
        )

    return concat_ws(
        "",
        transform(
            split(_random_choice(col(formats_col), lit(formats_col)), ""),
            fill_placeholder,
        ),
    )


def generate_synthetic_examples(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Deterministically generate ``count`` sentences as ``text`` and ``spans`` (``kind``, ``start``, ``end``)."""
    templates = [
        struct(
            lit(kind).cast("string").alias("kind"),
            lit(list(prefixes)).alias("leads"),
            lit(list(formats)).alias("forms"),
        )
        for kind, prefixes, formats in TEMPLATES
    ]
    sampled_templates = spark.range(count, numPartitions=2).select(
        "id",
        inline(array(_random_choice(array(*templates)))),
        lit(["", "????? ", "??? ??????, "]).alias("openings"),
        lit(list(SUFFIXES)).alias("endings"),
    )
    parts = sampled_templates.select(
        "kind",
        concat(_fill_random_template("openings"), _fill_random_template("leads")).alias(
            "lead"
        ),
        _fill_random_template("forms").alias("value"),
        _fill_random_template("endings").alias("ending"),
    )
    span_sql = "struct(kind, length(lead) AS start, length(lead || value) AS end)"
    return parts.selectExpr(
        "lead || value || ending AS text",
        f"if(kind IS NULL, array(), array({span_sql})) AS spans",
    )
