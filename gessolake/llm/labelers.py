"""PII entity types, each with a broad regex for candidate spans and labelers that vote on them.

A labeler votes 1 for PII, -1 for non-PII, or 0 to abstain. ``form`` validates the format or
checksum, ``gazetteer`` checks parts of the span against lookup lists, and ``context`` checks the
preceding words. Patterns use possessive quantifiers and are anchored at the start of a character
run, so they take linear time and cannot overflow the stack on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    exists,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

LABELERS = ["form", "gazetteer", "context"]

# Gazetteers: common given names; words indicating a place, organisation or title, not a person;
# common top-level domains; file extensions that resemble them; and well-known identifier prefixes.
GIVEN_NAMES = """
    ahmed alice ana andreas anna antonio barbara camille carlos carmen chen claire daniel david
    elena elizabeth emily emma fatima francisco françois hans isabel james javier jean jennifer
    jessica john jorge josé joseph juan julia jürgen karen klaus laura linda lucas lucía luis manuel
    maria marie maría mark martin mary michael michel mohammed monika nathalie nicolas olivia
    patricia paul peter petra philippe pierre priya richard robert sabine sarah sofia sophie stefan
    susan thomas ursula wei william wolfgang
""".split()
NON_PERSON_WORDS = """
    airport avenue bank church city college company corporation county foundation gallery hospital
    hotel inc institute license ltd museum park public river road school square states street
    university
""".split()
TOP_LEVEL_DOMAINS = (
    "at|au|be|br|ca|ch|cn|com|de|edu|es|eu|fr|gov|in|io|it|jp|mx|net|nl|org|ru|uk|us"
)
FILE_EXTENSIONS = "css|gif|jpe?g|js|png|svg|webp"
CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
CALLING_CODES = r"^\+(?:1|2[07]|3[0-49]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])"
IBAN_COUNTRIES = r"^(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE)"
KEY_PREFIXES = r"^(?:AKIA|AIza|eyJ|gh[opsu]_|glpat-|[ps]k[-_]|xox[abp]-)"
PLACEHOLDERS = r"(?i)changeme|example|placeholder|xxxx|your[-_]"
PRIVATE_NETWORKS = r"^(?:0|10|127|192\.168|172\.(?:1[6-9]|2[0-9]|3[01]))\."

# Context keywords indicating that the following number or code is a non-personal identifier.
NON_PII_CUES = (
    "build|checksum|commit|digest|hash|invoice|isbn|item|md5|model|order|part|published|release|"
    "released|revision|serial|sha|sha1|sha256|sku|tracking|version"
)
MAIL_CUES = "contact|correo|courriel|e-?mail|kontakt|mail|mailto|reach|write"
PHONE_CUES = "call|cell|fax|handy|mobile|móvil|phone|tel|telefon|teléfono|téléphone"
CARD_CUES = "amex|card|carte|karte|kreditkarte|mastercard|tarjeta|visa"

DIGIT_RUN = r"[0-9](?:[\x20-]?[0-9])++"

Test = Callable[[Column], Column]


class EntityType(NamedTuple):
    """Detection rules for a PII type. Matches failing ``requires`` are dropped regardless of votes.

    Matches of a ``certain`` type need no votes to be reported, though their votes still help
    estimate labeler accuracy. Texts containing none of the characters in ``marks`` can be skipped.
    """

    name: str
    pattern: str
    form: Test
    gazetteer: Test
    cues: str
    requires: Test = lambda value: lit(True)
    certain: bool = False
    marks: str = ""

    def votes(self, value: Column, preceding_text: Column) -> list[Column]:
        """Return each labeler's vote on a match, in ``LABELERS`` order."""
        context = _pattern_labeler(
            _build_cue_pattern(self.cues), _build_cue_pattern(NON_PII_CUES)
        )
        return [self.form(value), self.gazetteer(value), context(preceding_text)]


def _build_cue_pattern(cues: str) -> str:
    """Build a regex matching text that ends with a cue followed by at most two words."""
    return rf"(?iU)\b(?:{cues})\b(?:\W+\w+){{0,2}}\W*$"


def _pattern_labeler(
    speaks_for: str | None = None, speaks_against: str | None = None
) -> Test:
    def vote(value: Column) -> Column:
        hits = [
            value.rlike(p).cast("int") if p else lit(0)
            for p in (speaks_for, speaks_against)
        ]
        return hits[0] - hits[1]

    return vote


def _predicate_labeler(predicate: Test) -> Test:
    return lambda value: when(predicate(value), 1).otherwise(-1)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: octet.rlike("^0*+(?:[0-9]{0,2}|1..|2[0-4].|25[0-5])$")
    )


def _passes_luhn(value: Column) -> Column:
    digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    weighted_digits = transform(
        digits, lambda d, i: when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9)
    )
    return aggregate(weighted_digits, lit(0), lambda acc, d: acc + d) % 10 == 0


def _is_card_number(value: Column) -> Column:
    return when(
        length(_extract_digits(value)).between(14, 19), _passes_luhn(value)
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return remainder == 1


def _name_gazetteer_vote(value: Column) -> Column:
    words = split(lower(value), " ")
    has_non_person_word = exists(words, lambda word: word.isin(NON_PERSON_WORDS))
    return (
        when(has_non_person_word, -1).when(words[0].isin(GIVEN_NAMES), 1).otherwise(0)
    )


# Spans with the same start offset are reported in this order.
ENTITY_TYPES = [
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        form=_predicate_labeler(
            lambda value: value.rlike(r"^[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,24}$")
        ),
        gazetteer=_pattern_labeler(
            rf"(?i)\.(?:{TOP_LEVEL_DOMAINS})$", rf"(?i)\.(?:{FILE_EXTENSIONS})$"
        ),
        cues=MAIL_CUES,
        certain=True,
        marks="@",
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        form=_predicate_labeler(lambda value: ~value.rlike(r"(?:^|\.)0[0-9]")),
        gazetteer=_pattern_labeler(speaks_against=PRIVATE_NETWORKS),
        cues="address|adresse|client|dirección|host|ip|login|server",
        requires=_is_ipv4_address,
        certain=True,
    ),
    EntityType(
        "card",
        DIGIT_RUN,
        form=_pattern_labeler(
            r"^[0-9]{4}([ -]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?$"
        ),
        gazetteer=_pattern_labeler(CARD_ISSUERS),
        cues=CARD_CUES,
        requires=_is_card_number,
        certain=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        form=_predicate_labeler(lambda value: ~value.rlike(r"[ .-]{2}|\(.*\(")),
        gazetteer=_pattern_labeler(CALLING_CODES, r"^\+0"),
        cues=PHONE_CUES,
        requires=lambda value: length(_extract_digits(value)).between(10, 15),
        certain=True,
        marks="+",
    ),
    EntityType(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(](?i:at)[\])] ?[\w-]{1,63}+"
        r"(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\w-]{1,63}+){1,8}+",
        form=_pattern_labeler(r"(?i)[\[(]dot[\])]"),
        gazetteer=_predicate_labeler(
            lambda value: value.rlike(rf"(?i)\b(?:{TOP_LEVEL_DOMAINS})$")
        ),
        cues=MAIL_CUES,
        marks="[(",
    ),
    EntityType(
        "local_phone",
        r"[(0-9](?<![\w+.)/-].)(?<![0-9)] .)[0-9]{1,4}+\)?(?:[ ./-][0-9]{2,8}+){1,4}+(?!\w)",
        form=_pattern_labeler(
            r"^(?:\([2-9]\d\d\) |[2-9]\d\d-)\d{3}-\d{4}$|^0\d(?:[ .]\d\d){4}$",
            r"^\d{1,3}(?:[ .]\d{3})+$|^\d{1,3}(?:\.\d{1,3}){3}$",
        ),
        gazetteer=_pattern_labeler(
            r"^0(?:1[5-7]|[67])", r"^\(?0?8(?:00|33|44|55|66|77|88)\b"
        ),
        cues=PHONE_CUES,
        requires=lambda value: length(_extract_digits(value)).between(10, 12),
    ),
    EntityType(
        "bank_account",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?(?!\w)",
        form=_predicate_labeler(_is_iban),
        gazetteer=_predicate_labeler(lambda value: value.rlike(IBAN_COUNTRIES)),
        cues="account|bank|compte|cuenta|iban|konto|transfer",
    ),
    EntityType(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        form=_predicate_labeler(lambda value: ~value.rlike("-00-|-0000")),
        gazetteer=_predicate_labeler(lambda value: ~value.rlike("^(?:000|666|9)")),
        cues="security|ssn|taxpayer",
    ),
    EntityType(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        form=_pattern_labeler(
            r"(?:[A-Za-z][0-9].{0,12}){3}", r"(?:[a-z]{3}[-_][a-z]{0,12}){3}"
        ),
        gazetteer=_pattern_labeler(KEY_PREFIXES, PLACEHOLDERS),
        cues=r"\w*(?:key|passwd|password|secret|token)|bearer|contraseña|passwort",
        requires=lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
    ),
    EntityType(
        "name",
        r"\p{Lu}(?<!(?:\p{L}|[0-9]).)(?!(?:ear|err|rau|adame|onsieur|eñora?) )"
        r"\p{Ll}{1,24}+ \p{Lu}\p{Ll}{1,24}+(?!\p{L})",
        form=_pattern_labeler(speaks_against=r"^(\S+) \1$"),
        gazetteer=_name_gazetteer_vote,
        cues="dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|nom|nombre|patient|señora?|signed",
    ),
]
