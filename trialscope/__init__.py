"""trialscope: Spark jobs for clinical-trial registry analytics.

Subpackages: ``functions`` (rules and Column expressions), ``sources``
(readers and writers), ``operators`` (DataFrame operators), ``plans``
(the jobs) and ``streaming`` (request streams).
"""

__version__ = "0.1.0"
