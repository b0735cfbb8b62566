"""Read-only profiles and audits of the inputs, the cleaning step, the catalog join and the stored marts."""
