"""inkstone: Spark jobs for a handwritten-glyph image classification project.

The package turns the data work around an image classifier into DataFrame
operators: ingesting labelled glyph images from archive listings, indexing and
splitting them, preprocessing and augmenting pixels, scoring and training a
linear head on frozen embeddings, evaluating prediction logs, analysing
hyperparameter searches and scoring uploads as a stream.

Layout:

* ``inkstone.sources``   -- table readers, zip-archive and image-folder scans,
  JSON dictionaries and parameter files, tables that grow by batches.
* ``inkstone.functions`` -- column expressions (seeded hashing, array maths) and
  the small NumPy kernels run inside Arrow-batched tasks (PNG codec, pixels).
* ``inkstone.operators`` -- ``DataFrame -> DataFrame`` building blocks: labels,
  images, sampling, evaluation, studies, history, embeddings, similarity,
  strokes, training and features.
* ``inkstone.plans``     -- whole jobs over the project's tables, each a function
  of ``(spark, tables_dir)``.
* ``inkstone.streaming`` -- Structured Streaming jobs for uploads and embeddings.
"""

__version__ = "0.1.0"
