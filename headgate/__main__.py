from headgate.cli import main

raise SystemExit(main())
