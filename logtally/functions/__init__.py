"""Column expressions: product page, network prefix, common-log time and UTC keys."""
