from datetime import date, datetime

import pytest

from loanlake.months import month_range, parse_day, parse_month, shift_month


@pytest.mark.parametrize(
    "day", ["2023-07-05", "2023-7-5", date(2023, 7, 5), datetime(2023, 7, 5, 12)]
)
def test_parse_day_accepts_dates_and_padded_or_unpadded_strings(day):
    assert parse_day(day) == date(2023, 7, 5)


@pytest.mark.parametrize(
    "day",
    [None, "", "2023-07", "2023/07/01", "2023-02-30", " 2023-07-01", "01-07-2023"],
)
def test_parse_day_rejects_invalid_input(day):
    with pytest.raises(ValueError):
        parse_day(day)


def test_parse_month_requires_first_day_of_month():
    with pytest.raises(ValueError, match="first day"):
        parse_month("2023-07-02")


def test_month_range_includes_start_and_end_months():
    assert month_range("2023-11-15", "2024-01-01") == (
        date(2023, 11, 1),
        date(2023, 12, 1),
        date(2024, 1, 1),
    )
    assert month_range("2024-05-20", "2024-05-10") == (date(2024, 5, 1),)
    assert month_range("2024-05-01", "2024-04-30") == ()


def test_shift_month_crosses_year_boundaries():
    assert shift_month(date(2024, 1, 31), -13) == date(2022, 12, 1)
