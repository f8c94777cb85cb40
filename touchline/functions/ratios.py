"""SQL expressions for rounded ratios of integers."""


def ratio(numerator: str, denominator: str, digits: int = 2) -> str:
    """Return the exact quotient rounded half away from zero, or null if the denominator is 0.

    Rounding uses integer arithmetic because floating-point error can put a tie such as
    23 / 80 = 28.75% just below the midpoint and round it down. The denominator must not be
    negative.
    """
    scale = 10**digits
    offset = f"if(({numerator}) < 0, -({denominator}), {denominator})"
    scaled = (
        f"({2 * scale}L * ({numerator}) + {offset}) div (2L * nullif({denominator}, 0))"
    )
    return f"(({scaled}) / {scale}D)"


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total` to one decimal place, or null if `total` is 0."""
    return ratio(f"100L * ({part})", total, digits=1)
