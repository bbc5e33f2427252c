"""I/O for collections, stored tables, saved models and the shared scratch folder."""
