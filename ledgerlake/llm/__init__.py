"""Operators that prepare text, pages and vectors for training language models.

Functions of this package run inside Python workers, which need not have the
package installed: they are shipped with the job.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
