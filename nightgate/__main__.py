from nightgate.cli import main

raise SystemExit(main())
