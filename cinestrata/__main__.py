from cinestrata.cli import main

raise SystemExit(main())
