"""Writers: labelled batch tables and streaming file sinks."""
