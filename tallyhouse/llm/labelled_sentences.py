"""A small dataset of synthetic sentences with labelled PII spans, for training a tagger.

Use it until you have labelled text of your own. All names and numbers are randomly generated.
"""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_local_df

# Placeholders: # digit, ~ hex digit, ^ uppercase letter, ? lowercase letter, {w} or {W} word.
ENTITY_TEMPLATES = {
    "email": "{w}@{w}.com|{w}.{w}@{w}.org|{w}.##@{w}#.{w}.com|{W}_{w}##@{w}.co.uk"
    "|{w}+{w}@{w}-{w}.de"
    "|{w} [at] {w} [dot] com|{w}(at){w}.org|{w}[at]{w}[dot]net|{w}.{w} (at) {w} (dot) com",
    "ip": "1##.##.#.1##|##.1##.##.##|1##.1##.1##.#|##.#.#.##|2~~~:~~~:~~~~::~~:~~~~|fe80::~~~~:~~~"
    "|2###:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
    "card": "4###############|5### #### #### ####|4###-####-####-####|37## ###### #####",
    "phone": "+1 (###) ###-####|(###) ###-####|(###) ###-####|###-###-####|###-###-####"
    "|###.###.####|+## ## #### ####|+###########|1-###-###-####|0# ## ## ## ##|0### #######"
    "|0## #### ####",
    "national_id": "###-##-####",
    "iban": "DE## #### #### #### #### ##|GB## ^^^^ #### #### #### ##|^^####################"
    "|^^##^^^^##############",
    "name": "{W} {W}|{W} {W}|{W} {W}|{W} ^. {W}|{W} {W}-{W}|{W}",
    "address": "### {W} Street|## {W} Road|#### {W} {W} Avenue|# {W} Lane|### {W} Drive"
    "|## {W} Street|#### {W} Ave|### {W} Boulevard|#### {W} Street|## {W} Avenue"
    "|### {W} Road",
}
# Prefixes for each entity type. Only names require one, as capitalized words alone are ambiguous.
CONTEXT_PREFIXES = {
    "email": "||email|Email:|write to|contact",
    "ip": "||from|IP|host|address",
    "card": "||card|Card:|Visa|paid with",
    "phone": "|||call|Phone:|Tel.|tel:|mobile|fax|call me at",
    "national_id": "||SSN|SSN:|social security number",
    "iban": "|IBAN|IBAN:|account|transfer to",
    "name": "Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Herr|Frau|Madame|Monsieur|Señor|Señora|Dear|Name:"
    "|my name is|My name is|Regards,|Sincerely,|signed by",
    "address": "||lives at|Address:|ship to",
}
HARD_NEGATIVE_TEMPLATES = (
    "####-##-##|##/##/####|##.##.####|##:##|##:##:##|19##|20##|#|##|###|#####|#.#|#.##|#.##.#"
    "|#,###,###|##%|version #.#.#|Version #.#|v#.##|ISBN 978-#-###-#####-#|order ########|pp. ##-##"
    "|19##-20##|(20##)|~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~|{w}=~~~~~~~~~~~~~~~~~~|^^-####"
    '|{w} = "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"|^^^^^^#^^#^^^^^##^^^|www.{w}.com|https://{w}.org/{w}'
    "|{W} {W}|{W} {W} {W}|^^ ^^-^^ #.#|## {W} {W}|### {w}|in 19## and 20##|@{w}|{w}.{w}|# ## ###"
    "|the name is {w}|the street|the road|Wall Street|by {W} {W}|is {W} {W}|{w}_{w}|[##]|20## 20##"
    "|~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~|^. {W}|^. {W}|{W}. ^. {W}|^?. {W}|^?. {W} {W}|^??. {W}"
    "|$##.##"
)
FUNCTION_WORDS = (
    "a an and at be by for from in is it me my of on or that the this to was with "
    "das der die ein im mit und von zu de des du en et la le les un con el es los para por que se y"
).split()
SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "?": string.ascii_lowercase,
}


def generate_labelled_sentences(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Return `count` rows of synthetic `text` with labelled PII `spans`."""
    rng = Random(seed)
    return create_local_df(
        spark, (_generate_sentence(rng) for _ in range(count)), SCHEMA
    )


def _generate_word(rng: Random) -> str:
    syllables = (
        rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiouaeioué") for _ in range(5)
    )
    return "".join(syllables)[rng.randrange(2) : rng.randint(4, 10)]


def _fill_template(templates: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] in _PLACEHOLDER_ALPHABETS:
            return rng.choice(_PLACEHOLDER_ALPHABETS[match[0]])
        return (
            _generate_word(rng).capitalize()
            if match[0] == "{W}"
            else _generate_word(rng).replace("é", "e")
        )

    return re.sub(
        r"[#~^?]|\{[wW]\}", fill_placeholder, rng.choice(templates.split("|"))
    )


def _generate_filler(rng: Random) -> str:
    """Generate short filler text, occasionally a heading, in all caps or separated by symbols."""
    if rng.random() < 0.04:
        return "".join(
            f"{_generate_word(rng).capitalize()} " for _ in range(rng.randint(3, 20))
        )
    text, starts_sentence = "", rng.random() < 0.3
    separator = rng.choice([" | ", "!! ", "** ", " - "]) if rng.random() < 0.08 else " "
    for _ in range(rng.randrange(7)):
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.4 else _generate_word(rng)
        word = word[: rng.randint(1, 2)] if rng.random() < 0.08 else word
        punctuation = rng.choices(["", ",", "."], [8, 1, 1.5])[0]
        text += (
            (word.capitalize() if starts_sentence or rng.random() < 0.04 else word)
            + punctuation
            + separator
        )
        starts_sentence = punctuation == "."
    return text.upper() if rng.random() < 0.04 else text


def _generate_sentence(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.randint(1, 2)):
        if rng.random() < 0.4:
            text += _fill_template(HARD_NEGATIVE_TEMPLATES, rng)
        else:
            entity_type = rng.choice([*ENTITY_TEMPLATES, "phone", "name"])
            text += f"{_fill_template(CONTEXT_PREFIXES[entity_type], rng)} ".lstrip()
            entity_text = _fill_template(ENTITY_TEMPLATES[entity_type], rng)
            spans.append((entity_type, len(text), len(text) + len(entity_text)))
            text += entity_text
        text += rng.choices([" ", ", ", ". "], [3, 1, 1])[0] + _generate_filler(rng)
    return text.rstrip(), spans
