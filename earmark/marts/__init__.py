"""The five published data marts, plus derived and related tables."""
