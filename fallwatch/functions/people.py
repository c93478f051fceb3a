"""Parse and normalise customer fields: name, email, birthday and phone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fallwatch.functions.clock import parse_date

MAX_AGE = 120
PHONE_DIGITS = 10
DAYS_PER_YEAR = 365.25

# Maps each Latin letter to the accented variants that normalise to it.
_ACCENTED = {
    "a": "àáâãäå",
    "c": "ç",
    "e": "èéêë",
    "i": "ìíîï",
    "n": "ñ",
    "o": "òóôõöø",
    "u": "ùúûü",
    "y": "ýÿ",
}


def birth_year(birthday: Column) -> Column:
    """Return the text before the birthday's first dash, unvalidated, as the risk graph expects."""
    return F.substring_index(birthday, "-", 1)


def parse_birthday_lenient(birthday: Column) -> Column:
    """Parse a birthday as an ISO date, falling back to day-first and then month-first formats."""
    year_last = r"\A(\d\d)[-/.](\d\d)[-/.](\d{4})\z"
    return F.coalesce(
        *(
            parse_date(F.regexp_replace(birthday, year_last, order))
            for order in ("$3-$2-$1", "$3-$1-$2")
        )
    )


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    return F.datediff(as_of_date, birth_date) / DAYS_PER_YEAR


def is_plausible_age(age: Column) -> Column:
    return age.between(0, MAX_AGE)


def folded(email: Column) -> Column:
    """Trim and lowercase an email address for case-insensitive matching."""
    return F.lower(F.trim(email))


def mailbox(email: Column) -> Column:
    """Normalise an email address with :func:`folded`, then replace " at " with "@" and remove whitespace."""
    return F.regexp_replace(
        F.replace(folded(email), F.lit(" at "), F.lit("@")), r"\s", ""
    )


def normalised_name_tokens(name: Column) -> Column:
    """Split a name into sorted lowercase tokens, removing accents, punctuation and quoted nicknames."""
    unaccented = F.translate(
        F.lower(name),
        "".join(_ACCENTED.values()),
        "".join(letter * len(variants) for letter, variants in _ACCENTED.items()),
    )
    return F.sort_array(
        F.regexp_extract_all(
            F.regexp_replace(unaccented, '"[^"]*"', " "), F.lit(r"\p{L}+"), 0
        )
    )


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def phone_digits(phone: Column) -> Column:
    """Strip non-digits from a phone number, returning null unless exactly ten digits remain."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) == PHONE_DIGITS, digits)


def identifying_phone(phone: Column) -> Column:
    """Like :func:`phone_digits`, but return null for the all-zero placeholder."""
    return F.nullif(phone_digits(phone), F.lit("0" * PHONE_DIGITS))
