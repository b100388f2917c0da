"""rosterline: contact normalisation and entity resolution on Apache Spark.

The library turns researched company pages, each listing its people as JSON, into one
confidence-scored golden contact record per person name and team:

* stage one flattens the member lists, cleans names, emails and phones, fingerprints each
  person and queues the fingerprints not seen before (``operators.staging``);
* stage two matches queued members to a master list of known agents of the same team by
  email, phone, exact name and word-trigram similarity, keeps the best match, and upserts
  golden records (``operators.matching``, ``operators.merge``, ``plans.runs``);
* reports, lookups and quality checks read the resulting tables (``operators.quality``,
  ``operators.lookup``, ``operators.profile``, ``operators.graph``);
* ``streaming.incremental`` runs both stages on newly arrived company files.

Every operator is a function from DataFrames to DataFrames built from Spark's own column
expressions, so Catalyst plans and Tungsten executes the work.
"""

__version__ = "0.1.0"
