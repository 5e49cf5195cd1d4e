"""Correct past bills after changes to prices, log records, members or cards.

Each job recomputes only the charges that the change can affect. Charges are independent
across months, and across members with different full names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.audit.cards import resolve_replacement_chains
from trayledger.billing.charging import compute_account_balances, charge_swipes
from trayledger.billing.members import MemberLookup, filter_unlisted_cards
from trayledger.billing.swipes import filter_by_month
from trayledger.billing.tariffs import (
    SheetValidationResult,
    validate_sheets,
    decode_tariffs,
)
from trayledger.functions.flags import full_name
from trayledger.operators.joins import join_lookup, join_sparse
from trayledger.plans.ledger import Correction, compute_adjustments
from trayledger.site import Site
from trayledger.storage.scratch import materialize
from trayledger.storage.tables import period_in
from trayledger.storage.warehouse import Warehouse


def charge_sheets(
    site: Site, warehouse: Warehouse, sheet: DataFrame, output_dir: str | None = None
) -> SheetValidationResult:
    """Load initial or revised price sheets and bill the valid months as one `Correction`."""
    correction = Correction(site, warehouse)
    validation = correction.load_sheets(sheet)
    correction.complete(output_dir)
    return validation


def rebill_late_records(
    site: Site, warehouse: Warehouse, incoming: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Upsert records into the stored log as one `Correction`, and return its adjustments."""
    correction = Correction(site, warehouse)
    correction.merge_log(incoming)
    return correction.complete(output_dir)


def rebill_members(
    site: Site, warehouse: Warehouse, export: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Rebill all months with a new member list as one `Correction`, and return its adjustments."""
    correction = Correction(site, warehouse)
    correction.replace_members(export)
    return correction.complete(output_dir)


def revision_adjustments(site: Site, revisions: DataFrame) -> DataFrame:
    """Compute per-account adjustments from replacing price sheets with their valid revisions."""
    periods = validate_sheets(revisions, site.readers).accepted
    valid_revisions = revisions.filter(period_in(periods))
    new_tariffs = materialize(
        decode_tariffs(valid_revisions, site.readers, site.reader_mirrors)
    )
    swipes = filter_by_month(site.swipes, periods)
    members = MemberLookup(swipes, site.members)
    return compute_adjustments(
        _compute_balances(site, swipes, members, site.tariffs),
        _compute_balances(site, swipes, members, new_tariffs),
    )


def member_change_adjustments(site: Site, new_members: DataFrame) -> DataFrame:
    """Compute the adjustments to all past bills that a new member list would cause."""
    old = site.members
    new = materialize(new_members.select(*site.members.columns))
    changed_rows = (
        old.unionByName(new).groupBy(*old.columns).count().filter(F.col("count") == 1)
    )
    return _rebill_same_name_members(site, changed_rows, site.swipes, new)


def replaced_card_adjustments(site: Site) -> DataFrame:
    """Compute adjustments from remapping each retired card's swipes to its final replacement."""
    replaced_cards = resolve_replacement_chains(site.card_register).filter(
        F.col("hops") > 0
    )
    card_mapping = materialize(
        filter_unlisted_cards(
            replaced_cards.select("card_no", "final_card"), site.members
        )
    )
    current_cards = card_mapping.select(F.col("final_card").alias("cardno")).distinct()
    cardholders = join_lookup(site.members, current_cards, ["cardno"], "left_semi")
    remapped_swipes = (
        join_sparse(site.swipes, card_mapping, "card_no", "left")
        .withColumn("card_no", F.coalesce("final_card", "card_no"))
        .drop("final_card")
    )
    return _rebill_same_name_members(site, cardholders, remapped_swipes, site.members)


def _compute_balances(
    site: Site, swipes: DataFrame, members: MemberLookup, tariffs: DataFrame
) -> DataFrame:
    return compute_account_balances(
        charge_swipes(swipes, members, tariffs, site.exempt_people)
    )


def _rebill_same_name_members(
    site: Site, affected_members: DataFrame, swipes: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute adjustments from rebilling everyone who shares a full name with an affected member.

    Their charges are recomputed from ``swipes`` and ``members``. All other charges are unchanged.
    """
    # A non-null full name always contains a space, so the empty string is a safe null sentinel.
    name_key = F.coalesce(full_name(), F.lit("")).alias("full_name")
    affected_names = materialize(affected_members.select(name_key).distinct())
    full_lookup = MemberLookup(site.swipes, site.members)
    charges = charge_swipes(site.swipes, full_lookup, site.tariffs, site.exempt_people)
    old_balances = materialize(compute_account_balances(charges, name_key))
    unaffected_balances = join_sparse(
        old_balances, affected_names, "full_name", "left_anti"
    )
    same_name_members = join_lookup(
        members.select("*", name_key), affected_names, ["full_name"], "left_semi"
    )
    same_name_members = materialize(same_name_members.drop("full_name"))
    lookup = (
        full_lookup.among(same_name_members)
        if swipes is site.swipes
        else MemberLookup(swipes, same_name_members)
    )
    rebilled_balances = _compute_balances(site, swipes, lookup, site.tariffs)
    return compute_adjustments(
        old_balances.drop("full_name"),
        unaffected_balances.drop("full_name").unionByName(rebilled_balances),
    )
