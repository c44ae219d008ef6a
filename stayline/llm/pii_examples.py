"""Synthetic annotated sentences for bootstrapping a PII model before hand-labelled data is available.

All values are generated at random from format masks: ``#`` is a digit, ``%`` a digit from 2 to 9, ``~`` a hexadecimal
digit, ``*`` a letter and ``?`` the Luhn check digit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stayline.llm.pii_candidates import luhn_sum
from stayline.llm.spans import sql_string_literals

_NEUTRAL_PREFIXES = "|It is |See |and then |Here: |as noted, |The one with |("
_NEGATIVE_PREFIXES = "Order |Invoice no. |ISBN |serial: |Tracking code |Total: |ref |SKU |version |timestamp |$|#|id=|item/|x"
_PHONE_PREFIXES = "Phone: |Tel. |Call me on |mobile |Fax: |Telefon |my cell is "
_CARD_PREFIXES = "Card: |Visa |my card number is |Karte "
_NATIONAL_ID_PREFIXES = "SSN: |social security number |Tax ID |passport no. "
_SUFFIXES = "|.|, thanks| and more|\n|). Then| for now."

# Each template holds the PII kind (empty for a hard negative), the possible prefixes and the format masks.
_EXAMPLE_TEMPLATES = (
    (
        "spelled_email",
        f"{_NEUTRAL_PREFIXES}|Mail |Contact: ",
        "****[at]*****.com|***.**** (at) **** (dot) org|*## [at] ***.**",
    ),
    (
        "spelled_email",
        f"{_NEUTRAL_PREFIXES}|Write to |E-mail: ",
        "**** at ****** dot com|**.## at ***# dot ***** dot de",
    ),
    (
        "",
        _NEUTRAL_PREFIXES,
        "look at the dot *****|**** at *** dot *******|***** at a dot ***",
    ),
    (
        "long_ip",
        f"{_NEUTRAL_PREFIXES}|IP |host ",
        "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~|2001:~~~:~~:0:0:~~~~:~~~:~~~~",
    ),
    (
        "long_ip",
        f"{_NEUTRAL_PREFIXES}|address |client ",
        "2001:~~~::~~~~:~~~|fe80::~~~~:~~~~:~~~~:~~~~|2~~~:~~~~:~~::~",
    ),
    (
        "",
        f"{_NEUTRAL_PREFIXES}|at |host ",
        "1#:3#:2#|#:0#:1#|#:#:#|::|add::face|0#:1#:2#:1#|##::#|a::b",
    ),
    (
        "loose_card",
        f"{_NEUTRAL_PREFIXES}|{_CARD_PREFIXES}",
        "4###.####.####.###?|5### #### #### ###?|4##############?|37## ###### ####?",
    ),
    ("loose_card", _CARD_PREFIXES, "4### #### #### ####|5###-####-####-####"),
    ("", _NEGATIVE_PREFIXES, "################|####-####-####-####|###############"),
    (
        "",
        _NEUTRAL_PREFIXES,
        "################|19## 19## 20## 20##|#### #### #### ####|###############|1###############",
    ),
    (
        "local_phone",
        f"{_NEUTRAL_PREFIXES}|{_PHONE_PREFIXES}",
        "(%##) %##-####|%##-%##-####|%##.%##.####|(0##) #### ####|1-%##-%##-####",
    ),
    (
        "local_phone",
        f"{_NEUTRAL_PREFIXES}|{_PHONE_PREFIXES}",
        "0%# #### ####|07### ######|0% ## ## ## ##|0%.##.##.##.##",
    ),
    (
        "local_phone",
        _PHONE_PREFIXES,
        "%#########|0##########|%##-####|%## ### ###|%## %## ####|0## #######",
    ),
    (
        "",
        f"{_NEUTRAL_PREFIXES}|{_PHONE_PREFIXES}",
        "20##-0#-1#|1#.0#.20##|19##-20##|0#-2#-19##|20##-1#-0# 1#|(19##-20##",
    ),
    (
        "",
        _NEUTRAL_PREFIXES,
        "#.#######|#####.##|# ### ###|%#.###.###|##########|########|978-#-###-#####-#|#######|#####-####",
    ),
    (
        "",
        _NEUTRAL_PREFIXES,
        "# ## # ## ## #|##.# ##.# ##.#|###.###.##.###|##.##.###.#|#.##.#####.###|#############|###-#####",
    ),
    (
        "",
        _NEGATIVE_PREFIXES,
        "###-###-####|##########|#-###-#####-#|###-#######|#########|###-##-####",
    ),
    ("national_id", f"{_NEUTRAL_PREFIXES}|{_NATIONAL_ID_PREFIXES}", "###-##-####"),
    ("national_id", _NATIONAL_ID_PREFIXES, "#########|### ## ####"),
    ("", _NEUTRAL_PREFIXES, "#########|##### ####|###-######"),
)
_ALPHABETS = {
    "#": "0123456789",
    "%": "23456789",
    "~": "0123456789abcdef",
    "*": "abcdefghijklmnopqrstuvwxyz",
}


def generate_seed_examples(spark: SparkSession, count: int = 8_000) -> DataFrame:
    """Generate ``count`` deterministic sentences in ``text``, with their PII spans annotated in ``marked``."""

    def random_choice_sql(choices: str, salt: str) -> str:
        options = choices.split("|")
        return f"array({sql_string_literals(options)})[pmod(xxhash64(id, '{salt}'), {len(options)})]"

    templates = ", ".join(
        f"struct('{kind}' AS kind, {random_choice_sql(prefixes, 'lead')} AS lead, {random_choice_sql(masks, 'mask')} AS mask)"
        for kind, prefixes, masks in _EXAMPLE_TEMPLATES
    )
    placeholder_cases = " ".join(
        f"WHEN '{placeholder}' THEN substring('{alphabet}', int(pmod(xxhash64(id, place), {len(alphabet)})) + 1, 1)"
        for placeholder, alphabet in _ALPHABETS.items()
    )
    filled_mask = f"array_join(transform(split(mask, ''), (sign, place) -> CASE sign {placeholder_cases} ELSE sign END), '')"
    partial_checksum = luhn_sum(
        "regexp_replace(replace(value, '?', '0'), '[^0-9]', '')"
    )
    span = "struct(length(lead) AS start, length(lead) + length(value) AS end, kind)"
    return (
        spark.range(count)
        .selectExpr(
            "id",
            f"inline(slice(array({templates}), int(id % {len(_EXAMPLE_TEMPLATES)}) + 1, 1))",
        )
        .withColumn("value", expr(filled_mask))
        .withColumn(
            "value", expr(f"replace(value, '?', string(pmod(-{partial_checksum}, 10)))")
        )
        .selectExpr(
            f"concat(lead, value, {random_choice_sql(_SUFFIXES, 'ending')}) AS text",
            f"IF(kind = '', array(), array({span})) AS marked",
        )
    )
