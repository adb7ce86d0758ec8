"""Synthetic test data, small enough to calculate results by hand. All people are fictional."""

from datetime import date

LEADS = [
    (1, "  Ada@Example.com ", "Auto", "search", "2023-01-10", "North"),
    (2, "ada@example.com", "life", "direct", "01.02.2023", "North"),
    (3, "ada@example.com", "life", "direct", "02/01/2023", "South"),
    (4, "bo@example.com", None, "search", "2023-03-05", "East"),
    (4, "bo@example.com", "life", "direct", "05.03.2023", "East"),
    (5, "cy@example.com", "auto", "search", "2023-04-01", "West"),
    (5, "cy@example.com", "auto", "search", "2023-04-02", "west"),
    (6, "di@example.com", "auto", "search", "2023-01-20", None),
    (6, "ed@example.com", "auto", "search", "2023-01-20", None),
]
CONVERSIONS = [
    (10, 1, "ADA@example.com", "100,50", "2023-02-10", "Active"),
    (10, 1, "ADA@example.com", "100,50", "2023-02-10", "Active"),
    (11, None, "ada@example.com", "20.25", "01.02.2023", "cancelled"),
    (12, 999, "ada@example.com", "-5.00", "01/15/2023", "active"),
    (13, 1, "bo@example.com", None, "2023-03-06", "active"),
    (14, 2, "ada@example.com", "8.00", "2023-01-11", "pending"),
    (14, 2, "ada@example.com", "7.00", "2023-01-11", "pending"),
    (15, 5, "cy@example.com", "9.00", "2023-05-01", "cancelled"),
    (16, None, "zed@example.com", "1.234,56", "2023-05-01", "expired"),
    (17, 6, None, "3.00", "not a date", "active"),
]
CRM_EMAILS = [
    (1, "ada@example.com", None, date(2023, 2, 1)),
    (1, " ZED@example.com", date(2023, 2, 1), None),
    (2, "ada@example.com", date(2023, 2, 1), None),
    (3, "bo@example.com", None, None),
    (4, "bo@example.com", date(2023, 1, 1), None),
    (5, None, None, None),
]
