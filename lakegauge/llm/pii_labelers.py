"""PII kinds, with their candidate patterns and labeling functions.

A labeler returns a boolean column: true votes for PII, false votes against, and null abstains.
The patterns use possessive quantifiers that only start at the boundary of a character run, so
matching takes linear time and constant stack space regardless of text length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakegauge.functions.arrays import bind_once

# Gazetteers, in lower case.
GIVEN_NAMES = (
    "adam ahmed aisha alex ali alice amanda amy ana andrea andrew angela anna anthony antonio "
    "barbara ben brian carlos carmen carol charles chen chinedu chris christopher claire daniel "
    "david deborah diego dmitri donald edward elena elizabeth emily emma eric fatima francisco "
    "frank george giovanni giulia hannah hans hassan helen henry hiroshi ibrahim ingrid isabel "
    "ivan jack jacob james jane jason jean jennifer jessica john jorge josé joseph joshua juan "
    "julia karen kate kenji kevin klaus kwame lars laura linda lisa lucia luis marco margaret "
    "maria marie mary matthew mei melissa michael michel michelle miguel mohammed monika nancy "
    "natalia nathalie ngozi nicole olga olivia omar patricia patrick paul pedro peter pierre priya "
    "rachel rahul raj rebecca richard robert ryan samuel sandra sarah scott sergei sofia sophie "
    "stefan stephen steven susan thomas timothy ursula wei william yuki yusuf"
).split()
FAMILY_NAMES = (
    "adeyemi anderson bernard clark costa davis dubois fernandez ferrari fischer garcia gonzalez "
    "gupta hansen harris hernandez ivanov jackson jensen johnson jones kelly khan kim kowalski "
    "kumar lee lewis li liu lopez martin martinez mensah meyer miller moore müller murphy nguyen "
    "novak patel perez petrov robinson rodriguez rossi sanchez santos sato schmidt schneider "
    "sharma silva singh smith suzuki tanaka taylor thompson tran wang weber williams wilson yang "
    "yilmaz zhang"
).split()
INSTITUTION_WORDS = (
    "bank church college commons company corporation department foundation group hospital hotel "
    "inc institute license limited ltd museum office resources school service services society "
    "software support team university"
).split()
PLACE_WORDS = (
    "airport bay beach city county east fort island kingdom lake las los mount new north port "
    "republic river saint san santa são south states united valley west"
).split()
# Words that are capitalised only because they start a sentence or a heading.
SENTENCE_STARTERS = (
    "after and ask at but by call for from hello hi if in meet on see the to visit when"
)
STREET_WORDS = (
    "avenue ave boulevard blvd court drive lane place road rd square street st way"
).split()
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo yandex".split()
)
ROLE_MAILBOXES = (
    "abuse admin contact info noreply no-reply postmaster sales support".split()
)
IBAN_COUNTRIES = "at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se".split()
# Prefixes of major card schemes, common calling codes, and non-personal phone and IP ranges.
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|35|6011|62|65"
CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
TOLL_FREE_CODES = "800|833|844|855|866|877|888"
RESERVED_NETWORKS = r"0|10|127|169\.254|192\.168|255"
# Preceding words that mark a number or name as a non-personal identifier.
IDENTIFIER_CUES = (
    "version release build isbn order invoice serial sku tracking section chapter"
)

_MAILBOX_CHAR = "[A-Za-z0-9._%+-]"
_NAME = r"\p{Lu}\p{Ll}++"
_PERSON_CUES = (
    "mr mrs ms dr prof dear herr frau madame monsieur señor señora name named contact signed "
    "colleague friend patient met spoke emailed thanks regards sincerely written"
)
_PERSON_TRAILING_CUES = (
    "said says wrote writes asked told replied called joined who aged born"
)
_NAME_STOPWORDS = "|".join(f"{_PERSON_CUES} {SENTENCE_STARTERS}".split())
_NON_STOPWORD_NAME = rf"(?!(?iu:{_NAME_STOPWORDS})\b){_NAME}"
_NON_PERSON_WORDS = INSTITUTION_WORDS + PLACE_WORDS + STREET_WORDS
_PHONE_CUES = "phone tel telephone telefon teléfono téléphone mobile cell call fax"
_MAIL_CUES = "email mail contact write courriel correo"

Labeler = Callable[[Column], Column]


def _abstain(_: Column) -> Column:
    return F.lit(None).cast("boolean")


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one format of one kind of PII.

    `pattern` extracts candidates from texts that match the cheaper prefilter regex `clue`.
    `well_formed` is the regex labeler and `listed` is the gazetteer labeler. The context labeler
    looks for `cues` before a candidate and `sequels` after it. If `certain` is set, well-formed
    candidates are always treated as PII, regardless of the other votes.
    """

    name: str
    pattern: str
    cues: str
    well_formed: Labeler = _abstain
    listed: Labeler = _abstain
    certain: bool = False
    clue: str = "[0-9]"
    sequels: str = ""

    def votes(self, value: Column, before: Column, after: Column) -> dict[str, Column]:
        """Return each labeler's vote on a candidate, given the text `before` and `after` it."""
        is_partial_token = before.rlike(r"(?:[\p{L}\p{N}_]|[0-9][.-])\z")
        is_partial_token |= after.rlike(r"^(?:[\p{L}_]|[.-][0-9])")
        has_cue = _has_preceding_cue(before, self.cues)
        if self.sequels:
            has_cue |= after.rlike(rf"^[ ,(]++(?:{'|'.join(self.sequels.split())})\b")
        return {
            "format": self.well_formed(value),
            "boundary": F.when(is_partial_token, False),
            "gazetteer": self.listed(value),
            "context": _vote(has_cue, _has_preceding_cue(before, IDENTIFIER_CUES)),
        }


def _vote(is_positive: Column, is_negative: Column | None = None) -> Column:
    positive_vote = F.when(is_positive, True)
    return (
        positive_vote
        if is_negative is None
        else F.when(is_negative, False).otherwise(positive_vote)
    )


def _has_preceding_cue(before: Column, cues: str) -> Column:
    """Check whether any cue is among the last three words of `before`."""
    cue_pattern = "|".join(cues.split())
    return before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cue_pattern})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_gazetteer_word(value: Column, gazetteer: list[str]) -> Column:
    return F.arrays_overlap(
        F.split(F.lower(value), " "), F.split(F.lit(" ".join(gazetteer)), " ")
    )


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = "^0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"
    return F.forall(F.split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (i % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind_once(_extract_digits(value), is_valid)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _vote_on_mailbox(value: Column) -> Column:
    mailbox, provider = (
        F.regexp_extract(F.lower(value), "^(.*)@([a-z]*)", group) for group in (1, 2)
    )
    return _vote(provider.isin(MAIL_PROVIDERS), mailbox.isin(ROLE_MAILBOXES))


PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_MAILBOX_CHAR})){_MAILBOX_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        well_formed=F.isnotnull,
        listed=_vote_on_mailbox,
        certain=True,
        clue="@",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "ip address host client login from",
        well_formed=_is_ipv4_address,
        listed=lambda value: F.when(value.rlike(rf"^(?:{RESERVED_NETWORKS})\."), False),
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        "card visa mastercard amex credit debit karte carte tarjeta",
        well_formed=_passes_luhn,
        listed=lambda value: _vote(value.rlike(f"^(?:{CARD_ISSUERS})")),
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        well_formed=lambda value: F.length(_extract_digits(value)).between(9, 15),
        listed=lambda value: _vote(value.rlike(rf"^\+(?:{CALLING_CODES})")),
        certain=True,
    ),
    PiiKind(
        "national_phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _PHONE_CUES,
        well_formed=lambda value: _vote(
            value.rlike(r"^\(?[2-9].*-"), value.rlike(r"^\(?[01]")
        ),
        listed=lambda value: F.when(value.rlike(rf"^\(?(?:{TOLL_FREE_CODES})"), False),
    ),
    PiiKind(
        "spelled_email",
        rf"(?<!{_MAILBOX_CHAR}){_MAILBOX_CHAR}++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        _MAIL_CUES,
        well_formed=lambda value: value.rlike("[A-Za-z]{2}$"),
        clue=r"at[)\]]",
    ),
    PiiKind(
        "social_security",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        "ssn social security taxpayer",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "iban account konto compte cuenta",
        well_formed=_passes_mod_97,
        listed=lambda value: _vote(
            F.lower(F.substring(value, 1, 2)).isin(IBAN_COUNTRIES)
        ),
    ),
    PiiKind(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        "born birth birthday dob geboren né née nacido nacida",
    ),
    PiiKind(
        "street_address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: {_NAME}){{2,4}}",
        "address lives live living resides",
        listed=lambda value: _has_gazetteer_word(value, STREET_WORDS),
    ),
    PiiKind(
        "person",
        rf"(?={_NAME} \p{{Lu}})(?<!\p{{L}}){_NON_STOPWORD_NAME}(?: {_NON_STOPWORD_NAME}){{1,2}}",
        _PERSON_CUES,
        well_formed=lambda value: F.when(
            _has_gazetteer_word(value, _NON_PERSON_WORDS), False
        ),
        listed=lambda value: _vote(
            _has_gazetteer_word(value, GIVEN_NAMES + FAMILY_NAMES)
        ),
        clue=r" \p{Lu}",
        sequels=_PERSON_TRAILING_CUES,
    ),
)
