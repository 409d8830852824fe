"""PII detection rules: candidate span patterns and labeler settings for each PII type.

Patterns are written to run in linear time and without recursion on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennant.llm.columns import total

# Gazetteers: common given names and surnames of English, French, German and Spanish speakers.
GIVEN_NAMES = """
    Alejandro Alice Ana Andreas Andrew Anna Anthony Antonio Barbara Camille Carlos Carmen Catherine Charles Christopher
    Claire Daniel David Elizabeth Emily Emma Francisco François Hans Isabel Isabelle Jacques James Jane Javier Jean
    Jennifer Jessica John Joseph José Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Lukas Manuel Maria Marie
    Mary María Matthew Michael Michel Miguel Monika Nathalie Nicolas Patricia Paul Peter Petra Philippe Pierre Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
SURNAMES = """
    Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer Garcia García González Hoffmann Johnson
    Jones Lefebvre Leroy López Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez Schmidt Schneider Schulz
    Smith Sánchez Taylor Thompson Wagner Weber Williams Wilson
"""
# Words that precede a person's name, and words that indicate a non-person entity.
NAME_CUES = "contact dear dr frau herr madame mme monsieur mr mrs ms name nom nombre patient prof señor señora signed"
NON_PERSON_WORDS = "Avenue Bank Company Foundation Inc Institute License Ltd Museum Road School Street University"

_CAPITALISED = r"\p{Lu}\p{Ll}++"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_SSN = r"\d{3}-\d{2}-\d{4}(?![\w-])"
_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class PiiRule(NamedTuple):
    """A detection rule for one format of a PII type.

    Attributes:
        kind: The PII type.
        pattern: Regex that matches candidate spans.
        needs_digit: Whether texts without a digit can skip the pattern.
        is_base: Whether detection depends only on `well_formed`. Base spans are still labelled and used for training.
        well_formed: The regex labeler. Returns true to vote for a span, false to vote against, null to abstain.
        listed: The gazetteer votes for spans containing a match of this regex.
        delisted: The gazetteer votes against spans containing a match of this regex.
        cues: The context labeler votes for spans that closely follow one of these words.
        counter_cues: The context labeler votes against spans that closely follow one of these words.
    """

    kind: str
    pattern: str
    well_formed: Callable[[Column], Column]
    cues: str
    listed: str | None = None
    delisted: str | None = None
    counter_cues: str = "build invoice isbn order release serial sku tracking version"
    needs_digit: bool = True
    is_base: bool = False


def any_word_pattern(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated words."""
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return weighted - F.when(weighted > 9, 9).otherwise(0)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), total(terms) % 10 == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _reject_if(invalid_pattern: str) -> Callable[[Column], Column]:
    """Build a labeler that votes against invalid spans and otherwise abstains, as a valid format is inconclusive."""
    return lambda value: F.when(value.rlike(invalid_pattern), False)


_EMAIL_RULE = PiiRule(
    "email",
    rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda value: value.isNotNull(),
    cues="contact correo courriel email kontakt mail write",
    listed=rf"(?i)\b{any_word_pattern('gmail gmx hotmail icloud mail orange outlook proton yahoo')}",
    delisted=rf"(?i)^{any_word_pattern('admin info no-reply noreply postmaster sales support webmaster')}\b",
    needs_digit=False,
)
_IP_RULE = PiiRule(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    lambda value: value.rlike(rf"^{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}$"),
    cues="address client host ip login",
    delisted=r"^(?:0\.0\.0\.0$|127\.|255\.)",
)
_PHONE_RULE = PiiRule(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    _has_phone_length,
    cues="call fax mobile phone tel telefon teléfono téléphone",
    listed=r"^\+(?:1|33|34|44|49|52)",
    delisted=r"^(?:\+1\D*)?\(?8(?:00|77|88)\D",
)

# Spans with the same start offset are reported in this order.
RULES = (
    _EMAIL_RULE._replace(is_base=True),
    _IP_RULE._replace(is_base=True),
    PiiRule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        cues="amex card carte karte mastercard tarjeta visa",
        listed="^(?:3[47]|4|5[1-5]|6011)",
        is_base=True,
    ),
    _PHONE_RULE._replace(is_base=True),
    _EMAIL_RULE._replace(
        pattern=r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
    ),
    _IP_RULE._replace(
        pattern=r"(?<![\w:])\p{XDigit}{1,4}+(?:::?+\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        well_formed=lambda value: F.regexp_count(value, F.lit("::"))
        == (F.size(F.split(value, ":+")) < 8).cast("int"),
    ),
    _PHONE_RULE._replace(
        pattern=rf"(?<![\w+.-])(?!{_SSN})"
        r"(?:(?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-. ]\d{4}|0\d{1,4}(?:[ /-]\d{2,8}){1,4}+)(?![\w-])"
    ),
    PiiRule(
        "ssn",
        rf"(?<![\w-]){_SSN}",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        cues="security social ssn taxpayer",
    ),
    PiiRule(
        "iban",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        cues="account compte cuenta iban konto",
    ),
    PiiRule(
        "birthdate",
        r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![\w/-])",
        _reject_if(r"\b(?:00|3[2-9]|[4-9]\d)\b"),
        cues="birth birthday born dob geboren nacida nacido né née",
    ),
    PiiRule(
        "address",
        rf"(?<![\w.-])\d{{1,5}}+(?: {_CAPITALISED}){{2,4}}+|(?<!\p{{L}}){_CAPITALISED}(?<=straße|strasse) \d{{1,4}}+",
        _reject_if("^0"),
        cues="address adresse dirección lives resides wohnt",
        listed=rf" {any_word_pattern('Ave Avenue Boulevard Drive Lane Rd Road Street')}\b|stra(?:ß|ss)e ",
    ),
    PiiRule(
        "name",
        # Two or three capitalised words, excluding a title or a sentence-initial word before a given name.
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?={_CAPITALISED} \p{{Lu}})"
        rf"(?:{any_word_pattern(GIVEN_NAMES)}"
        rf"|(?!(?iu:{any_word_pattern(NAME_CUES)}) ){_CAPITALISED}(?! {any_word_pattern(GIVEN_NAMES)} \p{{Lu}}))"
        rf"(?: {_CAPITALISED}){{1,2}}+(?!\p{{L}})",
        _reject_if(r"(?:^| )(\S++) \1(?: |$)"),
        cues=NAME_CUES,
        listed=f"^{any_word_pattern(GIVEN_NAMES)} | {any_word_pattern(SURNAMES)}$",
        delisted=rf"\b{any_word_pattern(NON_PERSON_WORDS)}\b",
        needs_digit=False,
    ),
)
