"""Jobs that read from and write to a lake. Each can be interrupted at any point and safely rerun."""
