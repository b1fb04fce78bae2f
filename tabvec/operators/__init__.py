"""DataFrame -> DataFrame building blocks shared by the jobs in :mod:`tabvec.plans`."""
