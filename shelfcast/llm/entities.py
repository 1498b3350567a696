"""Regex patterns for detecting personal data (PII), and normalization for matching mentions of the same entity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    upper,
    when,
)

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Ana Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane
        Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary María Nathalie Olivia Patricia Petra
        Priya Sabine Sarah Sophie Susan Ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Andreas Antonio Bob Carlos Charles Daniel David François George Hans Jacques James Javier John Joseph
        José Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Nicolas Paul Pedro Peter Pierre Rahul
        Richard Robert Stefan Thomas William Wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αγγελική Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
# Honorifics that precede a name; abbreviated ones may end with a period.
TITLES = (
    "Miss Herr Frau Madame Monsieur Señor Señora Господин Госпожа Κύριος Κυρία".split()
)
ABBREVIATED_TITLES = "Mr Mrs Ms Dr Prof Mme Mlle Sr Sra".split()
# English street name suffixes.
STREET_SUFFIXES = (
    "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St Terrace".split()
)

# Cased letters and digits only, so entities adjacent to text in scripts without case or spaces still match.
ALPHANUMERIC = r"\p{LC}\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
API_KEY_PREFIX = r"AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-"
# Travel, fuel and national card schemes use leading digits that the major networks do not, so a 16-digit
# number may start with any digit. Groups that look like a list of four years are excluded.
_CARD_PATTERN = (
    r"[4-6]\d{18}|\d{16}|[1-6]\d{14}|3\d{13}|3\d{3}[ -]\d{6}[ -]\d{4,5}"
    r"|(?!(?:(?:1[89]|20)\d\d[ -]?){4})\d{4}(?:[ -]\d{4}){3}"
)

# If two patterns match at the same position, the one listed first takes precedence.
_NUMERIC_PATTERNS = {
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": _CARD_PATTERN,
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
    "street": rf"[1-9]\d{{0,4}}+[A-Z]? (?:\p{{Lu}}\p{{Ll}}{{1,30}}+ ){{1,3}}(?:{'|'.join(STREET_SUFFIXES)})",
}
_OTHER_PATTERNS = {
    "ipv6": rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}|(?:{_HEXTET}:){{1,5}}:(?:{_HEXTET}:){{0,4}}){_HEXTET}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2}(?: ?\d[A-Z\d]{3}){1,5}(?: ?\d{1,3})?",
}
_EMAIL_PATTERN = rf"[{ALPHANUMERIC}][{ALPHANUMERIC}._%+-]{{0,63}}+@(?:[{ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,24}}"
_API_KEY_PATTERN = r"A[KS]IA[A-Z\d]{16}|(?:gh[pousr]_|sk-|xox[abp]-)(?=[a-z_-]{0,40}[A-Z\d])[\w-]{20,255}"
# Matches the value assigned to a key such as "password". Cheap checks come first because this runs at every word.
_ASSIGNED_SECRET_PATTERN = (
    r"""(?<=[=:"']|[=:] )(?<=(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?)"""
    r"(?=[A-Za-z_+/-]{0,64}\d)[\w+/-]{8,4096}+"
)
_ENTITY_PATTERN = "|".join(
    [
        _EMAIL_PATTERN,
        rf"(?=[\d+(])(?:{'|'.join(_NUMERIC_PATTERNS.values())})",
        *_OTHER_PATTERNS.values(),
        _API_KEY_PATTERN,
        _ASSIGNED_SECRET_PATTERN,
    ]
)

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)}|(?:{'|'.join(ABBREVIATED_TITLES)})\.?)"
_PERSON_PATTERN = (
    r"(?=\p{Lu}\p{Ll}{1,12}+\.? \p{Lu})"
    rf"(?:(?:{_TITLE_PATTERN} ){{1,3}}{_NAME_PATTERN}(?: {_NAME_PATTERN})?|(?:(?:{'|'.join(_ALL_GIVEN_NAMES)}) ){{1,2}}(?:\p{{Lu}}\. )?{_NAME_PATTERN})"
)
_BEFORE = rf"(?<![{ALPHANUMERIC}])(?:"
_AFTER = rf")(?![{ALPHANUMERIC}])"


def has_entity(text: Column) -> Column:
    """Check whether the text contains any PII entity. Never returns null."""
    return coalesce(
        text.rlike(f"{_BEFORE}{_ENTITY_PATTERN}|{_PERSON_PATTERN}{_AFTER}"), lit(False)
    )


def extract_person_names(text: Column) -> Column:
    """Extract the distinct given names and surnames of people mentioned by full name or with a title."""
    person_mentions = regexp_extract_all(
        text, lit(_BEFORE + _PERSON_PATTERN + _AFTER), 0
    )
    names = regexp_extract_all(array_join(person_mentions, " "), lit(_NAME_PATTERN), 0)
    return sort_array(array_except(names, lit(TITLES + ABBREVIATED_TITLES)), asc=False)


def build_mention_pattern(names: Column) -> Column:
    """Build a per-row regex that matches all entity patterns and any occurrence of the extracted ``names``."""
    alternation = array_join(names, "|")
    names_pattern = when(
        size(names) > 0,
        concat(
            lit(r"|(?=\p{Lu})(?:"), alternation, lit("|"), upper(alternation), lit(")")
        ),
    )
    return concat_ws("", lit(_BEFORE + _ENTITY_PATTERN), names_pattern, lit(_AFTER))


def resolve_person_name(mention: Column, names: Column) -> Column:
    """Return the entry of ``names`` that matches the mention exactly or in uppercase, or null if there is none."""
    uppercase_match = get(F.filter(names, lambda name: upper(name) == mention), 0)
    return when(array_contains(names, mention), mention).otherwise(uppercase_match)


def classify_mention(mention: Column, name: Column) -> Column:
    """Return the entity type of a mention, where ``name`` is the result of ``resolve_person_name``."""
    entity_type = when(name.isin(_ALL_GIVEN_NAMES), "given_name").when(
        name.isNotNull(), "surname"
    )
    for label, pattern in {
        "email": _EMAIL_PATTERN,
        **_NUMERIC_PATTERNS,
        **_OTHER_PATTERNS,
    }.items():
        entity_type = entity_type.when(mention.rlike(f"^(?:{pattern})$"), label)
    return entity_type.otherwise("secret")


def normalize_mention(mention: Column, name: Column, entity_type: Column) -> Column:
    """Return a mention's canonical form, normalizing case, separators and the North American country code."""
    compact = lower(regexp_replace(mention, "[ .()-]", ""))
    return (
        when(entity_type == "phone", regexp_replace(compact, r"^\+?1(?=\d{10}$)", ""))
        .when(entity_type.isin("card", "ssn", "iban"), compact)
        .when(entity_type.isin("email", "ipv6"), lower(mention))
        .otherwise(coalesce(name, mention))
    )
