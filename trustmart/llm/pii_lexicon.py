"""PII detection patterns, and the name lists and alphabets used to generate surrogates."""

from dataclasses import dataclass


@dataclass(frozen=True)
class EntityPattern:
    """Java regexes for one kind of entity, and for the non-identifying prefix and suffix to preserve."""

    pattern: str
    kept_start: str = ""
    kept_end: str = ""


_EMAIL_PATTERN = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,126}\p{L}{2,63}+"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
)
_INTERNATIONAL_PHONE_PATTERN = r"\+\d(?:[ ()-]{0,2}\d){7,14}(?!\.\d)"
_KEY_PREFIX_PATTERN = "AKIA|gh[opsu]_|sk-|xox[abp]-"
_SECRET_LABEL_PATTERN = (
    r"""(?i:token|secret|password|passwd|api[_-]?key)["']? ?[:=] ?["']?"""
)
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"(?::\p{XDigit}{1,4}+)"
_IPV6_PREFIX_PATTERN = r"(?:[23]\p{XDigit}{3}|(?i:fe80))"

# Space-separated country codes, keyed by the length of their IBANs.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)

ENTITY_PATTERNS = {
    "email": EntityPattern(_EMAIL_PATTERN, kept_end=r"\.\p{L}+"),
    "ip_address": EntityPattern(
        rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)"
    ),
    "ipv6_address": EntityPattern(
        f"{_IPV6_PREFIX_PATTERN}(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}})",
        _IPV6_PREFIX_PATTERN,
    ),
    "mac_address": EntityPattern(
        f"{_HEX_PAIR}(?:(?::{_HEX_PAIR}){{5}}|(?:-{_HEX_PAIR}){{5}})"
    ),
    "iban": EntityPattern(rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_PATTERN})", "[A-Z]{2}"),
    "ssn": EntityPattern(r"\d{3}-\d{2}-\d{4}"),
    "card": EntityPattern(
        r"(?<!\d\.)\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}", r"\d"
    ),
    "phone": EntityPattern(
        f"{_NORTH_AMERICAN_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}",
        r"\+[17]|\+\d ?\d|1(?=[.-])",
    ),
    "secret": EntityPattern(
        rf"(?=[\w+/-]{{8}})(?:(?:{_KEY_PREFIX_PATTERN})[\w-]{{16,}}+|(?=[\w+/-]{{0,40}}?\d)(?<={_SECRET_LABEL_PATTERN})[\w+/-]++)",
        f"(?:{_KEY_PREFIX_PATTERN})(?=.*[A-Za-z0-9])",
    ),
}

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Mx Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra".split()

# Self-introduction phrases that precede a name.
INTRODUCTION_PHRASES = (
    "my name is",
    "ich heiße",
    "mein name ist",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
)

# Suffixes that mark gender in Russian and Greek family names.
GENDERED_SUFFIXES = (
    "ов",
    "ова",
    "ев",
    "ева",
    "ин",
    "ина",
    "ский",
    "ская",
    "ος",
    "ου",
    "ης",
    "ας",
)

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah Helen "
        "Isabel Jane Jennifer Jessica Julia Karen Katrin Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika "
        "Nancy Nathalie Olivia Patricia Petra Priya Sabine Sandra Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Diego Edward François "
        "George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael "
        "Miguel Mohammed Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each character class. Order matters: the first matching class is used.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArmenian}": _char_range("ա", "ֆ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsArabic}": _char_range("ت", "غ"),
    r"\p{IsDevanagari}": _char_range("क", "ह"),
    r"\p{IsThai}": _char_range("ก", "ฮ"),
    r"\p{IsHiragana}": _char_range("か", "も"),
    r"\p{IsKatakana}": _char_range("カ", "モ"),
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴徐孙马朱胡林",
    r"\p{IsHangul}": "김이박최정강조윤장임한오서신권황",
    r"\p{L}": _char_range("a", "z"),
}
