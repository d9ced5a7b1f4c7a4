"""The three ways a roster row names an organization, as frozen presets.

A channel fixes the roster key, the directory entity it links to, the fuzzy
name column, the match thresholds and the acceptance policy.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Callable

from pyspark.sql import Column

from orglink.functions.text import code_key, company_key


@dataclass(frozen=True)
class Channel:
    name: str                       # 'hospital', 'group' or 'company'
    key: str                        # roster key column (raw text)
    roster_name: str                # roster column holding the organization's name
    entity_space: str               # id space of the directory entity
    entity_field: str               # panel column naming the entity
    panel_required: tuple[str, ...]  # panel columns that must be non-null
    panel_dedupe: tuple[str, ...]   # per-year panel dedupe columns (besides the entity)
    carry: tuple[tuple[str, str], ...]  # link output column <- pair column
    drop_blank_winner: bool         # drop winners whose name is blank after stripping
    name_threshold: float
    name_inclusive: bool
    accept_on_name: bool            # a name match alone can accept a fuzzy match
    veto_religious: bool            # reject matched names with a religious keyword
    normalizer: Callable[[Column | str], Column]
    node_prefix: str                # prefix of the key's node label in the link graph
    street_threshold: float = 0.95


HOSPITAL = Channel(
    name="hospital", key="code7", roster_name="expl7", entity_space="hospital",
    entity_field="hosp_name", panel_required=("npi", "hosp_name", "hosp_ccn"),
    panel_dedupe=("hosp_name", "hosp_ccn", "npi", "street", "zip"),
    carry=(("ska_address", "address1"), ("hosp_name", "hosp_name"), ("hosp_ccn", "hosp_ccn"),
           ("pc_address", "street"), ("zip", "zip")),
    drop_blank_winner=True, name_threshold=0.85, name_inclusive=True,
    accept_on_name=True, veto_religious=False, normalizer=code_key, node_prefix="H:",
)

GROUP = Channel(
    name="group", key="code3", roster_name="expl3", entity_space="group",
    entity_field="org_name", panel_required=("npi", "org_name"),
    panel_dedupe=("org_name", "npi", "street", "zip"),
    carry=(("ska_address", "address1"), ("org_name", "org_name"),
           ("pc_address", "street"), ("zip", "zip")),
    drop_blank_winner=False, name_threshold=0.90, name_inclusive=False,
    accept_on_name=True, veto_religious=True, normalizer=code_key, node_prefix="G:",
)

COMPANY = Channel(
    name="company", key="company1", roster_name="company1", entity_space="group",
    entity_field="org_name", panel_required=("npi", "org_name"),
    panel_dedupe=("org_name", "npi", "street", "zip"),
    carry=(("ska_address", "address1"), ("org_name", "org_name"),
           ("pc_address", "street"), ("zip", "zip")),
    drop_blank_winner=False, name_threshold=0.90, name_inclusive=False,
    accept_on_name=False, veto_religious=False, normalizer=company_key, node_prefix="C:",
)

CHANNELS: tuple[Channel, ...] = (HOSPITAL, GROUP, COMPANY)


def match_rules() -> str:
    """The thresholds and acceptance rules of all channels, as text that changes when one of them does."""
    return repr([[(f.name, getattr(ch, f.name)) for f in fields(ch) if f.name != "normalizer"] for ch in CHANNELS])
