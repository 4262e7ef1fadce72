"""A one-award-at-a-time model of settling, written independently of the Spark plan."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd

ORDER = ["in_date", "company_code", "pending_points", "active_points", "points_last_expire_date",
         "in_user", "last_edit_date", "last_edit_user"]


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _records(pdf):
    return [{k: _none(v) for k, v in r.items()} for r in pdf.to_dict("records")]


def settle_model(tracker, ledger, profile, accounts, invoices, as_of: datetime):
    day = as_of.date()
    tracker = _records(tracker)
    ledger = {r["transaction_number"]: r for r in _records(ledger)}
    prof = profile.sort_values(ORDER, na_position="first", kind="stable")
    prof = _records(prof)
    acc = _records(accounts)
    valid = {a["customer_number"] for a in acc
             if a["status"] == "A" and a["country_code"] == "USB" and a["start_date"] is not None
             and a["expiration_date"] is not None and a["start_date"] <= as_of <= a["expiration_date"]}
    inv = invoices
    buyers = set(inv[inv["rma_number"].isna() | (inv["rma_number"] == 0)]["customer_number"].tolist())
    due = sorted((t for t in tracker if t["point_status"] == "P" and t["active_date"] is not None
                  and pd.Timestamp(t["active_date"]).date() == day), key=lambda t: t["tracker_id"])
    outcomes = []
    for t in due:
        c = t["customer_number"]
        q = c in valid and c in buyers
        row = ledger.get(t["point_trans_no"])
        led = (row is not None and row["customer_number"] == c and row["country_code"] == "USB"
               and (not q or row["status"] == "P"))
        if led:
            if q:
                bal = 2500 + sum(r["left_points"] for r in ledger.values()
                                 if r["customer_number"] == c and r["status"] == "A"
                                 and r["country_code"] == "USB" and r["left_points"] > 0)
                row["status"] = "A"
                row["available_balance"] = bal
                row["memo"] = None if row["memo"] is None else row["memo"] + ";Active Courtesy Points"
            else:
                row["left_points"] = 0
                row["memo"] = None if row["memo"] is None else row["memo"] + ";Cust Not Qualify"
            row["last_edit_date"] = as_of
            row["last_edit_user"] = "B2B Courtesyjob"
        target = None
        for p in prof:
            if p["customer_number"] == c and p["country_code"] == "USB":
                pend = p["pending_points"] or 0
                act = p["active_points"] or 0
                if pend - 2500 >= 0 and (not q or act >= 0):
                    target = p
                    break
        if target is not None:
            target["pending_points"] = (target["pending_points"] or 0) - 2500
            if q:
                target["active_points"] = (target["active_points"] or 0) + 2500
                target["points_last_expire_date"] = as_of + timedelta(days=120)
            target["last_edit_date"] = as_of
            target["last_edit_user"] = "Courtesyjob"
        pro = target is not None
        if q:
            msg = ";Actived" if led and pro else (
                ("" if led else ";Point Transaction update fail;") + ("" if pro else ";Profile data error"))
        else:
            msg = (";Cust Not Qualify" + ("" if led else ";Point Transaction update fail")
                   + ("" if pro else ";Profile data erro"))[:50]
        t["point_status"] = "A" if q and led and pro else "E"
        t["memo"] = None if t["memo"] is None else t["memo"] + msg
        t["last_edit_date"] = as_of
        t["last_edit_user"] = "Courtesyjob"
        outcomes.append((t["tracker_id"], c, q, led, pro, t["point_status"]))
    return tracker, list(ledger.values()), prof, outcomes
