"""KPI catalogue, vendor counter feeds and run settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

MEASURES = ("throughput", "payload", "availability")
RULES = ("throughput", "payload", "availability", "all_kpis")

FULL_AVAILABILITY = 100

ISO_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A site id is a region letter and four digits; a node id adds one more letter.
SITE_ID_PATTERN = "[A-Z][0-9]{4}"
NODE_ID_PATTERN = "[A-Z][0-9]{4}[A-Z]"


@dataclass(frozen=True)
class Kpi:
    """A KPI's CSV export header and its table column name."""

    header: str
    column: str


@dataclass(frozen=True)
class Technology:
    """A radio generation's three KPIs and its per-band acceptance date columns in the register."""

    generation: int
    throughput: Kpi
    payload: Kpi
    availability: Kpi
    acceptance_dates: tuple[str, ...]

    @property
    def kpis(self) -> tuple[Kpi, Kpi, Kpi]:
        return self.throughput, self.payload, self.availability

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Technology:
        kpis = {measure: Kpi(**values[measure]) for measure in MEASURES}
        return cls(
            values["generation"],
            acceptance_dates=tuple(values["acceptance_dates"]),
            **kpis,
        )


# KPI headers as exported by the network management system, mapped to table column names.
TECHNOLOGIES = (
    Technology(
        generation=2,
        throughput=Kpi(
            "2G_EGPRS_LLC_THROUGHPUT_IR(Kbps)", "egprs_llc_throughput_ir_kbps_2g"
        ),
        payload=Kpi(
            "2G_PAYLOAD_LLC_TOTAL_KBYTE_IR(KB)", "payload_llc_total_kbyte_ir_kb_2g"
        ),
        availability=Kpi("2G_TCH_AVAILABILITY_IR(%)", "tch_availability_ir_2g"),
        acceptance_dates=("soac_date_2g",),
    ),
    Technology(
        generation=3,
        throughput=Kpi(
            "3G_Throughput_HS_DC_NodeB_kbps_IR(%)", "throughput_hs_dc_nodeb_kbps_ir_3g"
        ),
        payload=Kpi(
            "3G_PAYLOAD_TOTAL_3G_KBYTE_IR(KB)", "payload_total_3g_kbyte_ir_kb_3g"
        ),
        availability=Kpi("3G Cell_Avail_Sys_IR(%)", "cell_avail_sys_ir_3g"),
        acceptance_dates=("soac_date_u2100", "soac_date_u900"),
    ),
    Technology(
        generation=4,
        throughput=Kpi(
            "4G_Throughput_UE_DL_kbps_IR(Kbps)", "throughput_ue_dl_kbps_ir_kbps_4g"
        ),
        payload=Kpi("4G_PAYLOAD_TOTAL_KBYTE_IR(KB)", "payload_total_kbyte_ir_kb_4g"),
        availability=Kpi("4G_CELL_AVAIL_SYS_IR", "cell_avail_sys_ir_4g"),
        acceptance_dates=("soac_date_l1800", "soac_date_l2600", "soac_date_l900"),
    ),
)


@dataclass(frozen=True)
class CounterFeed:
    """The raw throughput counter feed for one vendor and technology."""

    tech: int
    vendor: str
    node_header: str

    @property
    def table(self) -> str:
        return f"counters_{self.tech}g_{self.vendor}"

    @property
    def node_column(self) -> str:
        return self.node_header.lower()


# Counters common to all vendors: data volume, and transmission time summed over users.
COMMON_COUNTERS = ("volume_kbit", "active_ms")

# Each vendor uses its own header for the node identifier column.
COUNTER_FEEDS = (
    CounterFeed(4, "ericsson", "Ericsson_ENodeB"),
    CounterFeed(4, "huawei", "Huawei_LTE_eNodeB"),
    CounterFeed(4, "nsn", "NSN_FDD_LNBTS"),
    CounterFeed(2, "ericsson", "Ericsson_BTS"),
    CounterFeed(2, "huawei", "Huawei_BTS"),
    CounterFeed(2, "nsn", "NSN_BTS"),
)


@dataclass(frozen=True)
class Settings:
    """Network-specific configuration for a run.

    Attributes:
        technologies: The KPI catalogue.
        coverage_threshold: An hour with this many reporting sites or fewer is flagged.
        idle_kbps: Throughput up to this value counts as no traffic. The default is the largest
            value that rounds to 0.00 MB/s.
        availability_shows_traffic: Treat absent throughput as a failure when availability is
            positive, as well as when payload is positive.
        skipped_rules: (technology, rule) pairs that are not checked.
        deactivation_techs: Technologies for which deactivated sites are exempt.
        match_null_keys: In the report, let names with no site id join to lookup rows with no
            site id (null-safe join).
        malformed_column: The KPI column used to detect malformed rows.
        malformed_marker: The substring that marks a row as malformed.
        site_id_pattern: The regular expression whose first match in a name is its site id.
        time_format: The Spark datetime pattern of the ``Time`` field in exports.
        attach_counters: Store the vendor counters for throughput findings with each report.
    """

    technologies: tuple[Technology, ...] = TECHNOLOGIES
    coverage_threshold: int = 10900
    idle_kbps: float = 40.96
    availability_shows_traffic: bool = False
    skipped_rules: tuple[tuple[int, str], ...] = ()
    deactivation_techs: tuple[int, ...] = (2,)
    match_null_keys: bool = False
    malformed_column: str = "throughput_ue_dl_kbps_ir_kbps_4g"
    malformed_marker: str = "-,"
    site_id_pattern: str = SITE_ID_PATTERN
    time_format: str = ISO_TIME_FORMAT
    attach_counters: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "technologies", tuple(self.technologies))
        object.__setattr__(self, "skipped_rules", tuple(map(tuple, self.skipped_rules)))
        object.__setattr__(self, "deactivation_techs", tuple(self.deactivation_techs))

        if not self.techs or len(set(self.techs)) < len(self.techs):
            raise ValueError(
                f"the catalogue must list each technology once, not {self.techs}"
            )
        self._require_known(
            [*self.deactivation_techs, *(tech for tech, _ in self.skipped_rules)]
        )
        for _, rule in self.skipped_rules:
            if rule not in RULES:
                raise ValueError(f"unknown rule {rule!r}; the rules are {RULES}")
        if self.malformed_column not in self.kpi_columns:
            raise ValueError(
                f"malformed_column {self.malformed_column!r} is not in the catalogue"
            )
        if not self.idle_kbps >= 0:
            raise ValueError(f"idle_kbps must be at least 0, not {self.idle_kbps}")

    @property
    def techs(self) -> tuple[int, ...]:
        return tuple(technology.generation for technology in self.technologies)

    @property
    def kpis(self) -> tuple[Kpi, ...]:
        return tuple(kpi for technology in self.technologies for kpi in technology.kpis)

    @property
    def kpi_columns(self) -> tuple[str, ...]:
        return tuple(kpi.column for kpi in self.kpis)

    @property
    def acceptance_dates(self) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(
                d for tech in self.technologies for d in tech.acceptance_dates
            )
        )

    def chosen(self, techs: Sequence[int] | None) -> tuple[Technology, ...]:
        """Return the catalogue entries for ``techs``, or all entries if none are specified."""
        self._require_known(techs or ())
        return tuple(t for t in self.technologies if not techs or t.generation in techs)

    def _require_known(self, techs: Sequence[int]) -> None:
        for tech in techs:
            if tech not in self.techs:
                raise ValueError(
                    f"unknown technology {tech!r}; the catalogue has {self.techs}"
                )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, rejecting unknown keys."""
        unknown_keys = sorted(set(values) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        values = dict(values)
        if "technologies" in values:
            values["technologies"] = tuple(
                map(Technology.from_mapping, values["technologies"])
            )
        return cls(**values)


DEFAULTS = Settings()
