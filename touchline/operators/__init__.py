"""DataFrame-to-DataFrame operators over the raw snapshot tables and their derivatives."""
