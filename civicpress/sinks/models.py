"""Versioned storage for Spark ML models."""

from pyspark.ml import PipelineModel

from civicpress.sinks.versions import Version, VersionedFolder


class SavedModel(VersionedFolder):
    """A fitted pipeline that is versioned and replaced atomically, like any other output."""

    def save(self, model: PipelineModel) -> Version:
        version_number, folder = self._next_folder(self.latest())
        model.save(folder.path)
        parts = {"model": folder.name}
        return self.commit(
            Version(
                version_number,
                parts,
                columns={},
                rows=0,
                bytes=folder.size(),
                label=self.label,
            )
        )

    def load(self) -> PipelineModel:
        return PipelineModel.load((self.location / self.current().parts["model"]).path)
