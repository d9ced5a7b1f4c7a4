"""The linkage chain as named stages, each a table written once per run.

``Linkage`` builds each stage from the stages before it.  With a
``StageStore`` every stage is written as Parquet and reread, which cuts the
lineage (a lost executor recomputes only from the last written stage) and lets
a stopped run resume from its last completed stage.  Without a store every
stage stays a lazy plan, which suits small inputs and tests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.functions.text import DEFAULT_STOP_WORDS
from orglink.plans import links as L
from orglink.plans import matching as M
from orglink.plans import panel as P
from orglink.plans import residues as R
from orglink.plans import tagging as T
from orglink.plans.channels import CHANNELS, HOSPITAL, Channel, match_rules
from orglink.plans.registry import registry_match_rows, registry_names
from orglink.plans.roster import extract_roster
from orglink.sources.extracts import Extracts
from orglink.sources.storage import StageStore, new_run_dir


# Stages read by several later stages; written even when a run writes only its target.
SHARED_STAGES = frozenset({
    "backfilled_panel", "channel_residues", "registry_texts", "registry_vocabulary", "registry_postings",
    "residue_text_scores",
})


class Linkage:
    """Stages of the clinician-to-nonprofit linkage over one folder of extracts."""

    def __init__(self, extracts: Extracts, store: StageStore | None = None,
                 stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
                 write: Iterable[str] | None = None):
        self.x = extracts
        self.spark = extracts.spark
        self.store = store
        self.stop_words = tuple(stop_words)
        # Stages written to the store: all of them, or the shared ones plus ``write``.
        self.write = None if write is None else SHARED_STAGES | set(write)
        self._memo: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str, root: str | None = None, **kw) -> "Linkage":
        """A run over ``folder`` whose stages are written under ``root`` (fresh if omitted).

        An earlier run's ``root`` is resumed; ``ValueError`` if that run had other extracts, stop
        words or match rules.
        """
        run = cls(Extracts(spark, folder), StageStore(spark, root or new_run_dir(spark)), **kw)
        run.store.claim({"extracts": folder, "stop words": " ".join(sorted(run.stop_words)), "match rules": match_rules()})
        return run

    def _stage(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None,
               columns: list[str] | None = None, stored: bool = True) -> DataFrame:
        if name not in self._memo:
            wanted = self.write is None or name in self.write
            if self.store is not None and stored and wanted:
                df = self.store.get(name, build, partition_by)
            else:
                df = build()
            self._memo[name] = df.select(*columns) if columns else df
        return self._memo[name]

    # Directory panel -------------------------------------------------------
    def directory_panel(self) -> DataFrame:
        return self._stage("directory_panel",
                           lambda: P.build_directory_panel(self.x.directory(), self.x.layouts()),
                           partition_by=["year"], columns=P.PANEL_COLUMNS)

    def backfill(self) -> DataFrame:
        return self._stage("backfill_hospital_affiliations", lambda: P.backfill_hospital_affiliations(
            self.x.directory(), self.x.layouts(), self.x.affiliations()))

    def panel(self) -> DataFrame:
        return self._stage("backfilled_panel", lambda: P.backfilled_directory_panel(
            self.x.directory(), self.x.layouts(), self.x.affiliations()), columns=P.BACKFILLED_COLUMNS)

    # Roster and registry ---------------------------------------------------
    def roster(self) -> DataFrame:
        return self._stage("roster", lambda: extract_roster(self.x.roster()))

    def registry_rows(self) -> DataFrame:
        return self._stage("registry_match_rows", lambda: registry_match_rows(self.x.registry()))

    def registry_names(self) -> DataFrame:
        return self._stage("registry_names", lambda: registry_names(self.x.registry()))

    # Links by shared people ------------------------------------------------
    def entity_ids(self) -> DataFrame:
        return self._stage("directory_entity_ids", lambda: L.directory_entity_ids(self.panel()))

    def pairs(self, ch: Channel) -> DataFrame:
        # The group and company channels link to the same entities, listed once.
        listed = self._stage(f"listed_{ch.entity_space}", lambda: L.listed_people(self.panel(), ch))
        return self._stage(f"pairs_{ch.name}", lambda: L.channel_pairs(self.roster(), listed, ch))

    def votes(self, ch: Channel) -> DataFrame:
        return self._stage(f"votes_{ch.name}", lambda: L.channel_votes(self.pairs(ch), self.entity_ids(), ch))

    def winners(self, ch: Channel) -> DataFrame:
        return self._stage(f"winners_{ch.name}", lambda: L.channel_winners(self.votes(ch)), stored=False)

    def links(self, ch: Channel) -> DataFrame:
        def build():
            out = L.channel_links(self.pairs(ch), self.winners(ch), ch)
            if ch is HOSPITAL:
                out = out.orderBy(F.col(ch.key).asc(), F.col("shared_npi_count").desc())
            return out
        return self._stage(f"links_{ch.name}", build)

    def unmatched(self, ch: Channel) -> DataFrame:
        return self._stage(f"unmatched_{ch.name}",
                           lambda: L.channel_unmatched(self.roster(), self.winners(ch), ch))

    def unmatched_key_list(self, ch: Channel) -> DataFrame:
        return self._stage(f"unmatched_keys_{ch.name}",
                           lambda: self.unmatched(ch).select(ch.key).distinct())

    def candidates(self) -> DataFrame:
        return self._stage("link_candidates", lambda: L.link_candidates(
            {ch.name: self.votes(ch) for ch in CHANNELS}), stored=False)

    # Residues --------------------------------------------------------------
    def residues(self) -> DataFrame:
        return self._stage("channel_residues", lambda: R.extract_channel_residues(
            self.roster(), {ch.name: self.unmatched(ch) for ch in CHANNELS}), columns=R.RESIDUE_COLUMNS)

    def combined_residue(self) -> DataFrame:
        return self._stage("combined_residue", lambda: R.combine_residues(self.residues()),
                           columns=R.RESIDUE_COLUMNS)

    # Registry index and fuzzy matches --------------------------------------
    def index(self) -> M.RegistryIndex:
        if "__index" not in self._memo:
            texts = self._stage("registry_texts", lambda: M.registry_texts(self.registry_rows()))
            vocab = self._stage("registry_vocabulary", lambda: M.registry_vocabulary(texts, self.stop_words))
            post = self._stage("registry_postings", lambda: M.registry_postings(texts, vocab, self.stop_words))
            self._memo["__index"] = M.RegistryIndex(vocab, post)
        return self._memo["__index"]

    def tfidf_index(self) -> DataFrame:
        return self._stage("registry_tfidf_index",
                           lambda: M.registry_tfidf_index(self.registry_rows(), self.index()), stored=False)

    def residue_scores(self) -> DataFrame:
        def build():
            return M.score_texts(M.residue_texts(self.residues()), self.index(), self.stop_words)
        return self._stage("residue_text_scores", build)

    def matches(self, ch: Channel) -> DataFrame:
        return self._stage(f"matches_{ch.name}",
                           lambda: M.match_residue(self.residues(), self.residue_scores(), ch))

    def accepted(self, ch: Channel) -> DataFrame:
        return self._stage(f"accepted_{ch.name}", lambda: M.accept_matches(self.matches(ch), ch))

    # Tags --------------------------------------------------------------------
    def tagged_directory(self) -> DataFrame:
        return self._stage("tagged_directory", lambda: T.tag_directory(self.panel(), self.registry_names()),
                           partition_by=["year"],
                           columns=[*P.BACKFILLED_COLUMNS, *T.DIRECTORY_FLAGS])

    def tagged_roster(self) -> DataFrame:
        return self._stage("tagged_roster", lambda: T.tag_roster(
            self.roster(), {ch.name: self.links(ch) for ch in CHANNELS},
            {ch.name: self.accepted(ch) for ch in CHANNELS}, self.registry_names()))

    def tagged_people(self) -> DataFrame:
        return self._stage("tagged_people", lambda: T.tag_people_nonprofit(
            self.x.people(), self.tagged_directory(), self.tagged_roster()))

    # Reports -----------------------------------------------------------------
    def overlong_lines(self) -> DataFrame:
        """How many over-long lines each year's file loses."""
        return self._stage("report_overlong_lines", lambda: P.overlong_line_counts(self.x.directory(), self.x.layouts()))

    def missing_years(self) -> DataFrame:
        """Expected years without a directory file; warns when there are any."""
        missing = self._stage("report_missing_years", lambda: P.missing_years(self.x.layouts()))
        P.warn_of_missing_years(missing)
        return missing

    def flag_coverage(self) -> DataFrame:
        """People with any flag; warns when nobody has one."""
        coverage = self._stage("report_flag_coverage", lambda: T.nonprofit_flag_coverage(self.tagged_people()))
        T.report_flag_coverage(coverage)
        return coverage

    def stage_row_counts(self) -> DataFrame:
        """Rows retained at each stage of the fuzzy-matching half."""
        named = [(f"residue_{ch.name}", self.residues().where(F.col("channel") == ch.name)) for ch in CHANNELS]
        named.append(("residue_combined", self.combined_residue()))
        named += [(f"scored_{ch.name}", self.matches(ch)) for ch in CHANNELS]
        named += [(f"accepted_{ch.name}", self.accepted(ch)) for ch in CHANNELS]
        parts = [df.select(F.lit(stage).alias("stage"), F.count(F.lit(1)).cast("bigint").alias("rows"))
                 for stage, df in named]
        return reduce(DataFrame.unionByName, parts)

    def run_all(self) -> DataFrame:
        """Compute every stage in order and write the audit reports; return the person flags."""
        self.panel()
        self.roster()
        for ch in CHANNELS:
            self.links(ch)
            self.unmatched(ch)
            self.unmatched_key_list(ch)
        self.residues()
        self.combined_residue()
        for ch in CHANNELS:
            self.matches(ch)
            self.accepted(ch)
        self.tagged_directory()
        self.tagged_roster()
        people = self.tagged_people()
        self.overlong_lines()
        self.missing_years()
        self._stage("report_null_columns", lambda: P.audit_panel_null_columns(self.panel()))
        self._stage("report_stage_rows", self.stage_row_counts)
        self.flag_coverage()
        return people
