"""Run a long job in resumable stages that are skipped on rerun if their inputs are unchanged."""

from collections.abc import Callable, Sequence
from functools import partial

from backpay.sources.outputs import Outputs
from backpay.sources.state_store import StatePartitionedStore
from backpay.sources.storage import CompletionMarker, compute_fingerprint


class StageRunner:
    """Runs each stage in its own directory under ``root``, unless it already completed there for the same inputs."""

    def __init__(self, root: Outputs):
        self.spark, self.root = root.spark, root
        self._stamps: dict[str, str] = {}

    def run(
        self,
        name: str,
        stage_fn: Callable[[Outputs], object],
        inputs: object,
        upstream: Sequence[str] = (),
    ) -> None:
        """Run a stage that depends on ``inputs`` (fingerprints or settings) and on the ``upstream`` stages."""
        self._stamps[name] = compute_fingerprint(
            name, self.root.strict, inputs, [self._stamps[stage] for stage in upstream]
        )
        out = self.outputs(name)
        CompletionMarker(self.spark, out.path("_finished"), self._stamps[name]).run(
            partial(stage_fn, out)
        )

    def outputs(self, name: str) -> Outputs:
        """Return the ``Outputs`` for a stage's directory."""
        return Outputs(self.spark, name, self.root.folder, self.root.strict)

    def store(self, name: str) -> StatePartitionedStore:
        """Return the store holding the per-state results that a stage has written so far."""
        return StatePartitionedStore(self.outputs(name))
