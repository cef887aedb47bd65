"""Declarative specs of the staged feeds and of the two vault models.

A model lists which hubs, links and satellites exist, which feed fills each and
which columns it stores.  The loaders in vaultline.operators read nothing but
these specs, so adding an entity means adding a spec line.  Column order inside
a hash key matters and follows the lists below.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StageSpec:
    """How one typed ODS feed is staged for the vault.

    hubs: (hub name, source column); adds <hub>_key (raw text) and <hub>_pk (hash).
    links: (key column, source columns) hashed together.
    hashdiffs: (column, source columns) hashed together.
    """

    feed: str
    record_source: str
    ods_columns: tuple[str, ...]
    hubs: tuple[tuple[str, str], ...]
    links: tuple[tuple[str, tuple[str, ...]], ...] = ()
    hashdiffs: tuple[tuple[str, tuple[str, ...]], ...] = ()
    effective_from: str | None = None

    @property
    def columns(self) -> list[str]:
        cols = list(self.ods_columns)
        cols += [f"{h}_key" for h, _ in self.hubs]
        cols.append("record_source")
        cols += [f"{h}_pk" for h, _ in self.hubs]
        cols += [k for k, _ in self.links]
        cols += [k for k, _ in self.hashdiffs]
        cols.append("load_date")
        if self.effective_from:
            cols.append("effective_from")
        return cols

    @property
    def key_columns(self) -> list[str]:
        return [f"{h}_pk" for h, _ in self.hubs] + [k for k, _ in self.links]

    @property
    def hashed(self) -> dict[str, tuple[str, ...]]:
        """The source columns of every hash key and hashdiff."""
        return {f"{h}_pk": (src,) for h, src in self.hubs} | dict(self.links) | dict(self.hashdiffs)


@dataclass(frozen=True)
class HubSpec:
    name: str
    feeds: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dds_hub_{self.name}"

    @property
    def pk(self) -> str:
        return f"{self.name}_pk"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def columns(self) -> list[str]:
        return [self.pk, self.key, "load_date", "record_source"]


@dataclass(frozen=True)
class LinkSpec:
    name: str
    feed: str
    pk: str
    columns: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dds_link_{self.name}"


@dataclass(frozen=True)
class SatSpec:
    name: str
    feed: str
    parent: str
    hashdiff: str
    columns: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dds_sat_{self.name}_details"


@dataclass(frozen=True)
class VaultModel:
    name: str
    feeds: tuple[str, ...]
    hubs: tuple[HubSpec, ...]
    links: tuple[LinkSpec, ...]
    sats: tuple[SatSpec, ...]

    @property
    def tables(self) -> list[str]:
        return [h.table for h in self.hubs] + [lk.table for lk in self.links] + [s.table for s in self.sats]


STAGES: dict[str, StageSpec] = {
    "payment": StageSpec(
        feed="payment",
        record_source="payment - data lake",
        ods_columns=("user_id", "pay_doc_type", "pay_doc_num", "account", "phone", "billing_period", "pay_date", "sum"),
        hubs=(("user", "user_id"), ("account", "account"), ("billing_period", "billing_period"), ("pay_doc_type", "pay_doc_type")),
        links=(
            ("pay_pk", ("user_id", "billing_period", "pay_doc_type")),
            ("user_account_pk", ("user_id", "account")),
        ),
        hashdiffs=(
            ("user_hashdiff", ("user_id", "phone")),
            ("pay_hashdiff", ("pay_doc_type", "pay_doc_num", "sum")),
        ),
        effective_from="pay_date",
    ),
    "billing": StageSpec(
        feed="billing",
        record_source="billing - data lake",
        ods_columns=("user_id", "billing_period", "service", "tariff", "sum", "created_at"),
        hubs=(("user", "user_id"), ("billing_period", "billing_period"), ("service", "service"), ("tariff", "tariff")),
        links=(("user_billing_period_service_tariff_pk", ("user_id", "billing_period", "service", "tariff")),),
        effective_from="created_at",
    ),
    "issue": StageSpec(
        feed="issue",
        record_source="issue - data lake",
        ods_columns=("user_id", "start_time", "end_time", "service", "description", "title"),
        hubs=(("user", "user_id"), ("service", "service")),
        links=(("user_service_pk", ("user_id", "service")),),
        hashdiffs=(("service_hashdiff", ("user_id", "service", "description", "title")),),
    ),
    "traffic": StageSpec(
        feed="traffic",
        record_source="traffic - data lake",
        ods_columns=("user_id", "event", "device_id", "device_ip_addr", "bytes_sent", "bytes_received"),
        hubs=(("user", "user_id"), ("device_id", "device_id")),
        links=(("user_device_pk", ("user_id", "device_id")),),
        hashdiffs=(("device_hashdiff", ("user_id", "device_id", "device_ip_addr")),),
        effective_from="event",
    ),
    "mdm": StageSpec(
        feed="mdm",
        record_source="mdm",
        ods_columns=("id", "legal_type", "district", "registered_at", "billing_mode", "is_vip"),
        hubs=(("user", "id"),),
        hashdiffs=(("mdm_hashdiff", ("id", "legal_type", "district", "registered_at", "billing_mode", "is_vip")),),
    ),
}

# The five-feed warehouse model.
FULL_MODEL = VaultModel(
    name="full",
    feeds=("payment", "billing", "issue", "traffic", "mdm"),
    hubs=(
        HubSpec("user", ("payment", "billing", "issue", "traffic", "mdm")),
        HubSpec("account", ("payment",)),
        HubSpec("pay_doc_type", ("payment",)),
        HubSpec("billing_period", ("payment", "billing")),
        HubSpec("service", ("billing", "issue")),
        HubSpec("tariff", ("billing",)),
        HubSpec("device_id", ("traffic",)),
    ),
    links=(
        LinkSpec(
            "payment",
            "payment",
            "pay_pk",
            ("pay_pk", "user_pk", "billing_period_pk", "pay_doc_type_pk", "effective_from", "load_date", "sum", "record_source"),
        ),
        LinkSpec("user_account", "payment", "user_account_pk", ("user_account_pk", "user_pk", "account_pk", "load_date", "record_source")),
        LinkSpec(
            "user_billing_period_service_tariff",
            "billing",
            "user_billing_period_service_tariff_pk",
            (
                "user_billing_period_service_tariff_pk",
                "user_pk",
                "billing_period_pk",
                "service_pk",
                "tariff_pk",
                "effective_from",
                "load_date",
                "sum",
                "record_source",
            ),
        ),
        LinkSpec(
            "user_service",
            "issue",
            "user_service_pk",
            ("user_service_pk", "user_pk", "service_pk", "start_time", "end_time", "load_date", "record_source"),
        ),
        LinkSpec(
            "user_device",
            "traffic",
            "user_device_pk",
            ("user_device_pk", "user_pk", "device_id_pk", "effective_from", "bytes_sent", "bytes_received", "load_date", "record_source"),
        ),
    ),
    sats=(
        SatSpec("user", "payment", "user_pk", "user_hashdiff", ("user_pk", "user_hashdiff", "phone", "effective_from", "load_date", "record_source")),
        SatSpec(
            "pay",
            "payment",
            "user_pk",
            "pay_hashdiff",
            ("user_pk", "pay_doc_type_pk", "pay_hashdiff", "pay_doc_num", "effective_from", "load_date", "record_source"),
        ),
        SatSpec(
            "service",
            "issue",
            "user_service_pk",
            "service_hashdiff",
            (
                "user_service_pk",
                "user_pk",
                "service_pk",
                "service_hashdiff",
                "description",
                "title",
                "start_time",
                "end_time",
                "load_date",
                "record_source",
            ),
        ),
        SatSpec(
            "device",
            "traffic",
            "device_id_pk",
            "device_hashdiff",
            ("device_id_pk", "device_hashdiff", "device_ip_addr", "effective_from", "load_date", "record_source"),
        ),
        SatSpec(
            "mdm",
            "mdm",
            "user_pk",
            "mdm_hashdiff",
            ("user_pk", "mdm_hashdiff", "legal_type", "district", "registered_at", "billing_mode", "is_vip", "load_date", "record_source"),
        ),
    ),
)

# The payments-only model: four hubs, two links and two satellites fed by payments.
# Its payment link stores no amount; its pay satellite stores it after pay_doc_num.
PAYMENTS_MODEL = VaultModel(
    name="payments",
    feeds=("payment",),
    hubs=(
        HubSpec("user", ("payment",)),
        HubSpec("account", ("payment",)),
        HubSpec("pay_doc_type", ("payment",)),
        HubSpec("billing_period", ("payment",)),
    ),
    links=(
        LinkSpec(
            "payment",
            "payment",
            "pay_pk",
            ("pay_pk", "user_pk", "billing_period_pk", "pay_doc_type_pk", "effective_from", "load_date", "record_source"),
        ),
        FULL_MODEL.links[1],
    ),
    sats=(
        FULL_MODEL.sats[0],
        SatSpec(
            "pay",
            "payment",
            "user_pk",
            "pay_hashdiff",
            ("user_pk", "pay_doc_type_pk", "pay_hashdiff", "pay_doc_num", "sum", "effective_from", "load_date", "record_source"),
        ),
    ),
)
