"""A row-by-row model of the qualification, merchant by merchant."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

BEGIN, END = datetime(2021, 2, 15), datetime(2021, 3, 15)


class Qualification:
    """What each step finds, as sets of tuples in the order of the query's columns."""

    def __init__(self, accounts, customers, contacts, invoices, tracker, as_of=datetime(2021, 3, 10, 12)):
        midnight = datetime.combine(as_of.date(), datetime.min.time())
        registered = defaultdict(set)
        for row in customers:
            if BEGIN <= row.entered_date <= END:
                registered[row.customer_number].add(row.entered_date)
        merchants_of, contacts_of = defaultdict(set), defaultdict(set)
        for row in contacts:
            merchants_of[row.customer_number].add(row.merchant_id)
            contacts_of[row.merchant_id].add(row.customer_number)
        known_customers = {row.customer_number for row in tracker}
        known_merchants = {row.merchant_id for row in tracker}

        self.enrolled = set()
        for row in accounts:
            who = row.customer_number
            if row.status == "A" and row.country_code == "USB" and BEGIN <= row.in_date <= END and who not in known_customers:
                self.enrolled |= {(who, merchant, row.in_date, day) for merchant in merchants_of[who] for day in registered[who]}
        dates_of = defaultdict(set)  # (enrolled, entered) dates that all contacts of a merchant share
        for _, merchant, enrolled, entered in self.enrolled:
            dates_of[merchant].add((enrolled, entered))
        self.members = {(who, merchant, *dates) for merchant, found in dates_of.items()
                        for who in contacts_of[merchant] for dates in found}

        bought = defaultdict(dict)
        for row in invoices:
            if row.invoice_date >= midnight - timedelta(days=1):
                bought[row.customer_number][row.invoice_number] = tuple(row)
        self.recent, self.qualifying, self.winners, self.awards = set(), set(), set(), set()
        next_id = max((row.tracker_id for row in tracker), default=0) + 1
        for merchant in sorted(dates_of):
            fresh = [dates for dates in dates_of[merchant] if dates[0] >= midnight - timedelta(days=30)]
            if not fresh:
                continue
            own = {number: row for who in contacts_of[merchant] for number, row in bought[who].items()}
            self.recent |= {(merchant, *row) for row in own.values()}
            total = sum((row[2] for row in own.values()), Decimal(0))
            if total <= 500:
                continue
            first = own[min(own)]
            self.qualifying.add((merchant, first[0], total, len(own)))
            self.winners.add((merchant, *first))
            if merchant not in known_merchants:
                enrolled, entered = min(fresh)
                self.awards.add((next_id, first[1], merchant, entered, enrolled, first[0], first[3], first[4], "USB",
                                 None, None, None, None, as_of, "B2B Courtesyjob", None, None))
                next_id += 1
        self.funnel = {(len({row[0] for row in self.enrolled}), len({row[0] for row in self.members}), len(self.recent),
                        len(self.qualifying), len(self.awards))}
