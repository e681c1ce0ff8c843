"""Safe conversions that return null for malformed input instead of failing the job."""

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_number(text: str, dtype: str = "float") -> str:
    """Parse a decimal string as a ``float`` or ``double``, ignoring surrounding whitespace.

    Each failed cast costs a JVM exception, and a source may send 'suppressed' in most of its rows.
    A string comparison screens out words first, since they sort after digits, signs and whitespace.
    """
    numeric_prechecks = [
        f"typeof({text}) != 'string'",
        f"string({text}) < ':'",
        *(
            f"startswith(string({text}), '{literal}')"
            for literal in ("NaN", "Infinity")
        ),
    ]
    return f"if({' OR '.join(numeric_prechecks)}, try_cast({text} AS {dtype}), NULL)"


def parse_integer(text: str) -> str:
    """Parse a decimal string as a 32-bit integer, truncating the fraction: '1950.5' gives 1950."""
    return f"try_cast({parse_number(text, 'double')} AS int)"


def normalize_nfc(text: str) -> str:
    """Convert a non-null string to Unicode NFC using the ICU library bundled with Spark."""
    return f"java_method('com.ibm.icu.text.Normalizer', 'compose', {text}, false)"


def is_finite(value: str) -> str:
    """Check that a value is not infinite or NaN, which Spark sorts above infinity; null if null."""
    return f"(abs({value}) < double('Infinity'))"


def floor_divide(value: str, divisor: int) -> str:
    """Perform exact integer division, rounding towards negative infinity."""
    return f"((({value}) - pmod({value}, {divisor})) div {divisor})"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int({floor_divide(f'unix_micros({timestamp})', MICROS_PER_DAY)}))"
